"""Storage-independent access to the college's source tables."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.sizing import input_bytes
from rollbook.policy import PolicyOverrides, Policy
from rollbook.sources.schemas import CODE_TABLES, PERSON_TABLES, conform_to_schema

MAX_BROADCAST_CODE_BYTES = 4 << 20


class Records:
    """The source tables as DataFrames with declared types and internal column names.

    ``load`` returns a raw table by name. Each table is loaded and its columns are validated on
    first access. ``folder`` is the root directory for file-based sources. Jobs apply the business
    rules in this instance's ``policy``.
    """

    def __init__(
        self, load: Callable[[str], DataFrame], folder: str | None = None
    ) -> None:
        self.folder = folder
        self.policy = Policy()
        self._load = load
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Records":
        """Read tables from ``<folder>/<table>.parquet``, each a file or a directory of files."""
        return cls(
            lambda table: spark.read.parquet(f"{folder}/{table}.parquet"), folder
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Records":
        """Read tables or views from a database in the session's catalog."""
        return cls(lambda table: spark.table(f"{database}.{table}"))

    def under(self, overrides: PolicyOverrides) -> "Records":
        """Return a copy that shares the same tables, with ``overrides`` applied to its policy."""
        records = copy(self)
        records.policy = self.policy.changed(overrides)
        return records

    def check(self, *names: str) -> None:
        """Load and validate tables concurrently, so wide reports start sooner and fail fast."""
        with ThreadPoolExecutor() as pool:
            list(pool.map(self.table, names))

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(self._load(name), name)
        return self._tables[name]

    @property
    def registrations(self) -> DataFrame:
        """Course registrations, one row per status change."""
        return self.table("sfrstcr")

    @property
    def sections(self) -> DataFrame:
        """Course sections, one per term and CRN."""
        return self.table("ssbsect")

    @property
    def history(self) -> DataFrame:
        """Student records, one per person and effective term."""
        return self.table("sgbstdn")

    @property
    def term_headers(self) -> DataFrame:
        """Registration headers, one per person and term."""
        return self.table("sfbetrm")

    @property
    def test_attempts(self) -> DataFrame:
        """Admission and placement test attempts."""
        return self.table("sortest")

    @property
    def holds(self) -> DataFrame:
        """Holds, each valid over a closed interval of local time."""
        return self.table("sprhold")

    @property
    def aid_offers(self) -> DataFrame:
        """Financial aid offers by term and fund."""
        return self.table("rpratrm")

    @property
    def degrees(self) -> DataFrame:
        """Degrees applied for and awarded."""
        return self.table("shrdgmr")

    @property
    def details(self) -> DataFrame:
        """Union of the narrow per-person tables, with ``source_table`` as the discriminator."""
        return self.table("person_details")

    @property
    def enrollments(self) -> DataFrame:
        """Warehouse enrollments by student, term and level."""
        return self.table("student_term_level")

    @property
    def students(self) -> DataFrame:
        """Warehouse demographics, one row per student."""
        return self.table("student")

    @property
    def exams(self) -> DataFrame:
        """Warehouse admission exam scores."""
        return self.table("prospect_exam")

    def code_list(self, name: str) -> DataFrame:
        """Return a code lookup table, with a broadcast hint if its source is known to be small."""
        df = self._codes(name)
        return F.broadcast(df) if input_bytes(df) <= MAX_BROADCAST_CODE_BYTES else df

    def labels(self, name: str, code: str, description: str) -> DataFrame:
        """Return a lookup table's code and description columns, renamed as given for joining."""
        return (
            self.code_list(name).select("code", "description").toDF(code, description)
        )

    @property
    def calendar(self) -> DataFrame:
        """``term_code`` and ``term_start_date`` for terms with a non-null start date."""
        return (
            self.code_list("term")
            .filter(F.col("term_start_date").isNotNull())
            .select(F.col("code").alias("term_code"), "term_start_date")
        )

    def _codes(self, name: str) -> DataFrame:
        return self.table("code_values").filter(F.col("source_table") == name)


class UnstackedRecords(Records):
    """Sources that store each per-person table and code lookup table separately.

    This is the student information system's native layout. The union adds no overhead, since
    a filter on ``source_table`` prunes the other tables from the query plan.
    """

    def check(self, *names: str) -> None:
        super().check(
            *(name for name in names if name not in ("person_details", "code_values"))
        )

    @cached_property
    def details(self) -> DataFrame:
        person_dfs = [
            conform_to_schema(self._load(name), name, fields).withColumn(
                "source_table", F.lit(name)
            )
            for name, fields in PERSON_TABLES.items()
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), person_dfs
        )

    def _codes(self, name: str) -> DataFrame:
        return conform_to_schema(self._load(name), name, CODE_TABLES[name])


Source = str | Records


def open_records(spark: SparkSession, source: Source) -> Records:
    """Return ``source`` if it is already ``Records``, or open it as a Parquet table directory."""
    return source if isinstance(source, Records) else Records.from_folder(spark, source)
