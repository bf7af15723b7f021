"""DuckDB SQL equivalents of the ``services`` extracts."""

from rollbook.plans.cohorts_sql import effective_record_sql
from rollbook.plans.holds_sql import TERM_OPENING, hold_summaries_sql
from rollbook.students.definitions_sql import with_ctes

_HOLDS_QUERY = """
    SELECT sprhold_pidm AS pidm, sprhold_hldd_code AS hold_type, sprhold_release_ind AS release_ind,
           sprhold_from_date AS from_date, sprhold_to_date AS to_date
    FROM sprhold"""

DESCRIBED_HOLDS = with_ctes("SELECT hold_type, * EXCLUDE (hold_type) FROM typed_hold")

HOLD_HISTORY_FLAGS = with_ctes(hold_summaries_sql("typed_hold", "pidm"))

ACTIVE_HOLDS = f"{_HOLDS_QUERY} WHERE {TERM_OPENING} BETWEEN from_date AND to_date"

HOLD_TIMING = f"""
    SELECT *, {TERM_OPENING} AS as_of, from_date <= as_of AS has_begun, to_date < as_of AS has_ended
    FROM ({_HOLDS_QUERY})"""

FUNDED_OFFERS = with_ctes("FROM aid_offer WHERE offer_amt > 0")

PELL_OFFER_EXPORT = with_ctes("FROM pell_offer")

AID_PACKAGES = with_ctes("""
    SELECT pidm, term_code, sum(offer_amt)::DECIMAL(21, 2) AS offered,
           string_agg(DISTINCT fund_code, ', ' ORDER BY fund_code) FILTER (fund_code <> '') AS funds
    FROM aid_offer WHERE offer_amt > 0 GROUP BY pidm, term_code""")

AID_PACKAGE_RECORDS = with_ctes(effective_record_sql(f"({AID_PACKAGES})"))

PELL_AWARD_FLAGS = with_ctes("""
    SELECT pidm, term_code, if(count(offer_amt) > 0, 'Y', 'N') AS pell_award
    FROM term_load LEFT JOIN pell_offer USING (pidm, term_code)
    WHERE term_code = '202140' GROUP BY pidm, term_code""")

BLOCK_ASSIGNMENTS = with_ctes(
    """
    SELECT pidm, term_code, block_code
    FROM term_load LEFT JOIN assigned_block USING (pidm, term_code) WHERE term_code = '202140'"""
)
