"""DuckDB reference queries for the ``aid`` jobs."""

from rollbook.students.definitions_sql import with_ctes

TERM_PELL_AND_BLOCKS = with_ctes("""
    SELECT pidm, term_code, coalesce(grants, 0) AS pell_rows,
           if(grants > 0, 'Y', 'N') AS pell_award,
           coalesce(blocks, 0) AS block_rows, codes AS block_code
    FROM (SELECT pidm, term_code, count(*) FILTER (fund_code = 'FPELL' AND offer_amt > 0) AS grants
          FROM aid_offer GROUP BY ALL)
    FULL JOIN (SELECT pidm, term_code, count(*) AS blocks,
                      string_agg(DISTINCT block_code, ', ' ORDER BY block_code)
                          FILTER (block_code <> '') AS codes
               FROM assigned_block GROUP BY pidm, term_code) USING (pidm, term_code)
    WHERE term_code IS NOT NULL""")

AID_BY_ENROLLMENT_STATUS = with_ctes("""
    SELECT term_code AS period, fund_code,
           CASE WHEN enrolled_rows IS NULL THEN 'NONE' WHEN credits >= 12 THEN 'FT' ELSE 'PT' END
               AS load_status,
           count(DISTINCT pidm) AS recipients, sum(offer_amt)::DECIMAL(21, 2) AS offered,
           max(total)::DECIMAL(21, 2) AS largest_total
    FROM (SELECT *, sum(offer_amt) OVER (PARTITION BY pidm, term_code, fund_code) AS total
          FROM aid_offer WHERE offer_amt > 0 AND term_code IS NOT NULL)
    LEFT JOIN term_load USING (pidm, term_code) GROUP BY 1, 2, 3""")
