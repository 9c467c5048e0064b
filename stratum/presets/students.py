"""The student-performance rule set.

Everything that is specific to the student exam records lives here: the
fixed 20-column input schema, the recode dictionaries, the Silver quality
rules, the derived-feature recipes, the Gold table names and column orders.
Operators receive these objects; they know nothing about students.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class BucketRule:
    """``value <op> bound`` gives ``label``; the first matching rule wins."""

    op: str
    bound: float
    label: str


@dataclass(frozen=True)
class Bucketing:
    source: str
    target: str
    rules: tuple[BucketRule, ...]
    default: str


@dataclass(frozen=True)
class Ordinal:
    source: str
    target: str
    scores: tuple[tuple[str, int], ...]


@dataclass(frozen=True)
class Indicator:
    source: str
    target: str
    value: str


@dataclass(frozen=True)
class Recode:
    column: str
    mapping: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Domain:
    column: str
    allowed: tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """Where the layer tables live in the catalog."""

    catalog: str = "spark_catalog"
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "golden"
    bronze_table: str = "student_performance_bronze"
    silver_table: str = "student_performance_silver"
    table_format: str = "parquet"
    # (standard name, chosen name) of Gold tables that go by another name.
    gold_names: tuple[tuple[str, str], ...] = ()

    def qualified(self, schema: str, table: str) -> str:
        return f"{self.catalog}.{schema}.{table}"

    @property
    def bronze(self) -> str:
        return self.qualified(self.bronze_schema, self.bronze_table)

    @property
    def silver(self) -> str:
        return self.qualified(self.silver_schema, self.silver_table)

    def gold(self, table: str) -> str:
        return self.qualified(self.gold_schema, self.gold_name(table))

    def gold_name(self, table: str) -> str:
        return dict(self.gold_names).get(table, table)

    @property
    def schemas(self) -> tuple[str, str, str]:
        return (self.bronze_schema, self.silver_schema, self.gold_schema)


# The fixed input schema: 20 nullable columns, bound by position.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("Hours_Studied", T.IntegerType()),
        T.StructField("Attendance", T.IntegerType()),
        T.StructField("Parental_Involvement", T.StringType()),
        T.StructField("Access_to_Resources", T.StringType()),
        T.StructField("Extracurricular_Activities", T.StringType()),
        T.StructField("Sleep_Hours", T.IntegerType()),
        T.StructField("Previous_Scores", T.IntegerType()),
        T.StructField("Motivation_Level", T.StringType()),
        T.StructField("Internet_Access", T.StringType()),
        T.StructField("Tutoring_Sessions", T.IntegerType()),
        T.StructField("Family_Income", T.StringType()),
        T.StructField("Teacher_Quality", T.StringType()),
        T.StructField("School_Type", T.StringType()),
        T.StructField("Peer_Influence", T.StringType()),
        T.StructField("Physical_Activity", T.IntegerType()),
        T.StructField("Learning_Disabilities", T.StringType()),
        T.StructField("Parental_Education_Level", T.StringType()),
        T.StructField("Distance_from_Home", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Exam_Score", T.IntegerType()),
    ]
)

SOURCE_COLUMNS: tuple[str, ...] = tuple(f.name for f in SOURCE_SCHEMA.fields)
INT_COLUMNS: tuple[str, ...] = tuple(
    f.name for f in SOURCE_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)
)
STRING_COLUMNS: tuple[str, ...] = tuple(
    f.name for f in SOURCE_SCHEMA.fields if isinstance(f.dataType, T.StringType)
)

# Allowed values of the categorical domains.
LEVELS = ("Low", "Medium", "High")
PEER_LEVELS = ("Negative", "Neutral", "Positive")
GENDERS = ("Male", "Female")
YES_NO = ("Yes", "No")

# Bronze recode dictionaries.  They are identity maps: a value without an
# entry is kept, so aliases such as 'Y' or 'Si' are not corrected.
YES_NO_MAP = (("Yes", "Yes"), ("No", "No"))
LEVEL_MAP = (("Low", "Low"), ("Medium", "Medium"), ("High", "High"))
PEER_MAP = (("Positive", "Positive"), ("Negative", "Negative"), ("Neutral", "Neutral"))

BRONZE_RECODES: tuple[Recode, ...] = (
    Recode("Internet_Access", YES_NO_MAP),
    Recode("Extracurricular_Activities", YES_NO_MAP),
    Recode("Learning_Disabilities", YES_NO_MAP),
    Recode("Parental_Involvement", LEVEL_MAP),
    Recode("Motivation_Level", LEVEL_MAP),
    Recode("Family_Income", LEVEL_MAP),
    Recode("Teacher_Quality", LEVEL_MAP),
    Recode("Peer_Influence", PEER_MAP),
)

# Which code_maps map applies to which column when recoding from the table.
CODE_MAP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Internet_Access", "yes_no"),
    ("Extracurricular_Activities", "yes_no"),
    ("Learning_Disabilities", "yes_no"),
    ("Parental_Involvement", "level"),
    ("Motivation_Level", "level"),
    ("Family_Income", "level"),
    ("Teacher_Quality", "level"),
    ("Access_to_Resources", "level"),
    ("Peer_Influence", "peer"),
    ("Gender", "gender"),
)
# Columns recoded by the school rules, and the map that holds their rules.
SCHOOL_CODE_MAP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("School_Type", "school_type"),
    ("Parental_Education_Level", "education"),
    ("Distance_from_Home", "distance"),
)

# Silver rules, in the order they are checked.
REQUIRED: tuple[str, ...] = ("Hours_Studied", "Attendance", "Exam_Score")
DOMAINS: tuple[Domain, ...] = (
    Domain("Parental_Involvement", LEVELS),
    Domain("Motivation_Level", LEVELS),
    Domain("Teacher_Quality", LEVELS),
    Domain("Family_Income", LEVELS),
    Domain("Peer_Influence", PEER_LEVELS),
    Domain("Gender", GENDERS),
)

# Ordinal scores.
LEVEL_SCORES = (("Low", 1), ("Medium", 2), ("High", 3))
PEER_SCORES = (("Negative", 1), ("Neutral", 2), ("Positive", 3))

LEVEL_ORDINALS: tuple[Ordinal, ...] = (
    Ordinal("Motivation_Level", "motivation_score", LEVEL_SCORES),
    Ordinal("Parental_Involvement", "parental_involvement_score", LEVEL_SCORES),
    Ordinal("Family_Income", "family_income_score", LEVEL_SCORES),
    Ordinal("Teacher_Quality", "teacher_quality_score", LEVEL_SCORES),
)
PEER_ORDINAL = Ordinal("Peer_Influence", "peer_influence_score", PEER_SCORES)
ACCESS_ORDINAL = Ordinal("Access_to_Resources", "access_score", LEVEL_SCORES)

INDICATORS: tuple[Indicator, ...] = (
    Indicator("Internet_Access", "internet_access_int", "Yes"),
    Indicator("Extracurricular_Activities", "extracurricular_int", "Yes"),
    Indicator("Learning_Disabilities", "learning_disabilities_int", "Yes"),
)

HOURS_BUCKET = Bucketing(
    "Hours_Studied",
    "hours_bucket",
    (
        BucketRule("<=", 5, "0-5"),
        BucketRule("<=", 10, "6-10"),
        BucketRule("<=", 15, "11-15"),
        BucketRule("<=", 20, "16-20"),
    ),
    "21+",
)
ATTENDANCE_BUCKET = Bucketing(
    "Attendance",
    "attendance_bucket",
    (
        BucketRule("<", 50, "<50"),
        BucketRule("<=", 75, "50-75"),
        BucketRule("<=", 90, "76-90"),
    ),
    ">90",
)
SLEEP_BUCKET = Bucketing(
    "Sleep_Hours",
    "sleep_bucket",
    (BucketRule("<", 6, "Short"), BucketRule("<=", 8, "Optimal")),
    "Long",
)
BUCKETS: tuple[Bucketing, ...] = (HOURS_BUCKET, ATTENDANCE_BUCKET, SLEEP_BUCKET)

# resource_index = 5 x internet flag + 2 x extracurricular flag
#                  + tutoring sessions (NULL as 0) + access-to-resources score
RESOURCE_TERMS: tuple[tuple[str, int, bool], ...] = (
    # (column, weight, NULL counts as 0)
    ("internet_access_int", 5, False),
    ("extracurricular_int", 2, False),
    ("Tutoring_Sessions", 1, True),
    ("access_score", 1, False),
)

# risk_flag = (Attendance < 60 OR Previous_Scores < 50) AND disability flag = 1
RISK_ANY_OF: tuple[tuple[str, str, float], ...] = (
    ("Attendance", "<", 60),
    ("Previous_Scores", "<", 50),
)
RISK_ALL_OF: tuple[tuple[str, str, float], ...] = (("learning_disabilities_int", "==", 1),)

INGESTION_COLUMN = "ingestion_date"
PROCESSING_COLUMN = "processing_ts"

DERIVED_COLUMNS: tuple[str, ...] = (
    "motivation_score",
    "parental_involvement_score",
    "family_income_score",
    "teacher_quality_score",
    "peer_influence_score",
    "internet_access_int",
    "extracurricular_int",
    "learning_disabilities_int",
    "hours_bucket",
    "attendance_bucket",
    "sleep_bucket",
    "resource_index",
    "study_efficiency",
    "risk_flag",
)

BRONZE_COLUMNS: tuple[str, ...] = SOURCE_COLUMNS + (INGESTION_COLUMN,)
SILVER_COLUMNS: tuple[str, ...] = BRONZE_COLUMNS + DERIVED_COLUMNS + (PROCESSING_COLUMN,)

# The Gold fact table: Silver reordered, without ingestion_date and the flags.
FACT_COLUMNS: tuple[str, ...] = (
    "Hours_Studied",
    "Attendance",
    "Sleep_Hours",
    "Previous_Scores",
    "Exam_Score",
    "Motivation_Level",
    "Parental_Involvement",
    "Access_to_Resources",
    "Family_Income",
    "Teacher_Quality",
    "School_Type",
    "Peer_Influence",
    "Physical_Activity",
    "Learning_Disabilities",
    "Parental_Education_Level",
    "Distance_from_Home",
    "Gender",
    "Tutoring_Sessions",
    "Internet_Access",
    "Extracurricular_Activities",
    "hours_bucket",
    "attendance_bucket",
    "sleep_bucket",
    "resource_index",
    "motivation_score",
    "parental_involvement_score",
    "family_income_score",
    "teacher_quality_score",
    "peer_influence_score",
    "study_efficiency",
    "risk_flag",
    "processing_ts",
)

MEASURE = "Exam_Score"

# Numeric features correlated with the exam score; family_income_score is
# deliberately left out.
CORR_FEATURES: tuple[str, ...] = (
    "Hours_Studied",
    "Attendance",
    "Sleep_Hours",
    "Previous_Scores",
    "Physical_Activity",
    "Tutoring_Sessions",
    "resource_index",
    "motivation_score",
    "parental_involvement_score",
    "teacher_quality_score",
    "peer_influence_score",
)

FACT_TABLE = "fact_student_performance"
CORR_TABLE = "corr_with_exam"
# Gold aggregate tables and their group keys.
AGGREGATES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("agg_exam_by_gender", ("Gender",)),
    ("agg_exam_by_hours_bucket", ("hours_bucket",)),
    ("agg_exam_by_attendance_bucket", ("attendance_bucket",)),
    ("agg_exam_by_motivation", ("Motivation_Level",)),
    ("agg_exam_school_vs_income", ("School_Type", "Family_Income")),
)
GOLD_TABLES: tuple[str, ...] = (FACT_TABLE,) + tuple(t for t, _ in AGGREGATES) + (CORR_TABLE,)


@dataclass(frozen=True)
class StudentSpec:
    """The whole rule set, bundled for the layer compositions."""

    schema: T.StructType = SOURCE_SCHEMA
    string_columns: tuple[str, ...] = STRING_COLUMNS
    recodes: tuple[Recode, ...] = BRONZE_RECODES
    required: tuple[str, ...] = REQUIRED
    domains: tuple[Domain, ...] = DOMAINS
    ordinals: tuple[Ordinal, ...] = LEVEL_ORDINALS + (PEER_ORDINAL,)
    indicators: tuple[Indicator, ...] = INDICATORS
    buckets: tuple[Bucketing, ...] = BUCKETS
    resource_ordinal: Ordinal = ACCESS_ORDINAL
    resource_terms: tuple[tuple[str, int, bool], ...] = RESOURCE_TERMS
    risk_any_of: tuple[tuple[str, str, float], ...] = RISK_ANY_OF
    risk_all_of: tuple[tuple[str, str, float], ...] = RISK_ALL_OF
    measure: str = MEASURE
    corr_features: tuple[str, ...] = CORR_FEATURES
    fact_columns: tuple[str, ...] = FACT_COLUMNS
    aggregates: tuple[tuple[str, tuple[str, ...]], ...] = AGGREGATES
    layout: Layout = field(default_factory=Layout)


STUDENTS = StudentSpec()
