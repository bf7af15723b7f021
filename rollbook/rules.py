"""Business rule constants: codes, college mergers, labels and thresholds.

Values that vary by college serve only as defaults for ``rollbook.policy.Policy``.
"""

# Student information system codes.
UNDERGRADUATE = "UG"
EXCLUDED_CAMPUS = "XXX"
WAITLISTED = "WL"
ACTIVE_STUDENT = "AS"
FRESHMAN = "F"
ACTIVE_SECTION = "A"
AWARDED_DEGREE = "AW"
PELL_FUND = "FPELL"
INSTITUTIONAL_HOURS = "I"
NONRESIDENT_CITIZENSHIP = "2"
HISPANIC_ETHNICITY = "2"
HISPANIC_RACE_LETTER = "H"
RACE_CODE_SEPARATOR = "|"

# Two-character term code suffixes.
SPRING = "20"
FALL = "40"

# Credits per term for full-time status and for one full-time equivalent (FTE).
FULL_TIME_CREDITS = 12
FTE_CREDITS = 15

# Maps merged college codes to their successor codes.
COLLEGE_CODE_MERGERS = {
    "CT": "SC",
    "EF": "ED",
    "HI": "HS",
    "MA": "SC",
    "NS": "SC",
    "TE": "SC",
}

# Maps merged or renamed colleges to their current names. The asterisks are part of the names.
COLLEGE_NAME_MERGERS = {
    "* Natural Sciences": "Coll of Sci, Engr & Tech",
    "*Education/Family Studies/PE": "College of Education",
    "Computer Information Tech": "Coll of Sci, Engr & Tech",
    "History/Political Science": "Coll of Humanities/Soc Sci",
    "Humanities & Social Sciences": "Coll of Humanities/Soc Sci",
    "Mathematics": "Coll of Sci, Engr & Tech",
    "Nursing": "College of Health Sciences",
    "Technologies": "Coll of Sci, Engr & Tech",
}

# Warehouse ethnicity labels, in order of precedence, and their source flag columns.
INTERNATIONAL_LABEL = "International student"
NONRESIDENT_LABEL = "Non-resident alien"
ETHNICITY_FLAG_LABELS = {
    "is_hispanic_latino_ethnicity": "Hispanic",
    "is_multi_racial": "Multiracial",
    "is_hawaiian_pacific_islander": "Hawaiian/Pacific Islander",
    "is_black": "Black/African American",
    "is_american_indian_alaskan": "American Indian/Alaskan",
    "is_asian": "Asian",
    "is_white": "White",
}
UNSPECIFIED_LABEL = "Unspecified"

# Maps report columns to registrar test codes.
PLACEMENT_TESTS = {
    "act_score": "A05",
    "act_math": "A02",
    "act_english": "A01",
    "accuplacer_wri": "CPTW",
    "aleks": "ALEKS",
}

# Maps alternate test codes to their canonical codes.
TEST_CODE_ALIASES = {"A02N": "A02", "ALEKSN": "ALEKS"}

# Maps report columns to warehouse exam codes.
ADMISSION_EXAMS = {"act_score": "ACT", "sat_score": "SATR"}

# School codes that indicate a high-school equivalency diploma.
GED_SCHOOLS = ("459995", "960000")

# Weight of high-school GPA in the admission index.
INDEX_GPA_WEIGHT = 10

# Subjects reported in separate course lists.
ENGLISH = "ENGL"
MATH = "MATH"

# First-year experience: one entire subject, plus individual courses from other subjects.
FIRST_YEAR_SUBJECT = "SSC"
FIRST_YEAR_COURSES = (
    ("ART", "1001"),
    ("BUS", "1050"),
    ("DNC", "1001"),
    ("MUSC", "1001"),
    ("THTR", "1001"),
)

# Courses numbered below this are developmental.
COLLEGE_LEVEL_NUMBER = "1000"

# Format of AP results in transcript comments: "AP Exam - Civics test score - 4".
AP_MARKER = "AP"
AP_HEADING_LENGTH = 10
AP_SCORE_WORDING = " test score -"

# Lookup keys for first-generation status in the supplemental attributes.
FIRST_GENERATION_TABLE = "SPBPERS"
FIRST_GENERATION_ATTRIBUTE = "FIRST_GEN_STUDENT"

# Maximum display list length that report consumers accept, in UTF-8 bytes.
MAX_LIST_BYTES = 4000
