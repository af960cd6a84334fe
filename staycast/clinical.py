"""Clinical vocabularies and thresholds used in the cohort definitions."""

# A stay is a readmission if it begins less than this many days after the previous discharge.
READMISSION_DAYS = 30

# Readings taken up to this many days before admission are attributed to the stay.
READING_LOOKBACK_DAYS = 2

# Medication event statuses that count as an administered dose.
ADMINISTERED_STATUSES = (
    "Administered",
    "Administered Bolus from IV Drip",
    "Administered in Other Location",
    "Applied",
    "Applied in Other Location",
    "Delayed Administered",
    "Delayed Applied",
    "Partial Administered",
    "Started",
    "Started in Other Location",
    "Restarted",
    "Restarted in Other Location",
    "Removed Existing / Applied New",
    "Removed Existing / Applied New in Other Location",
)

# Measurement names in the readings table, and the sentinel value for "not measured".
BMI = "BMI (kg/m2)"
WEIGHT = "Weight (Lbs)"
HEIGHT = "Height (Inches)"
BLOOD_PRESSURE = "Blood Pressure"
BODY_MEASURES = (BMI, WEIGHT, HEIGHT)
NOT_MEASURED = "."

# Plausible range for each measurement. Bounds are inclusive.
PLAUSIBLE_RANGES = {
    "bmi": (10, 100),
    "height": (36, 84),
    "weight": (50, 800),
    "sbp": (70, 200),
    "dbp": (30, 130),
}

# ICD-9 procedure chapter ranges. A chapter's index is its category.
PROCEDURE_CHAPTERS = (
    ("00", "00"),
    ("01", "05"),
    ("06", "07"),
    ("08", "16"),
    ("17", "17"),
    ("18", "20"),
    ("21", "29"),
    ("30", "34"),
    ("35", "39"),
    ("40", "41"),
    ("42", "54"),
    ("55", "59"),
    ("60", "64"),
    ("65", "71"),
    ("72", "75"),
    ("76", "84"),
    ("85", "86"),
    ("87", "99"),
)

# Maps keywords to race groups. The first matching keyword takes precedence.
RACE_KEYWORDS = {
    "ASIAN": "Asian",
    "HISPANIC": "Hispanic/Latino",
    "WHITE": "White",
    "BLACK": "Black",
}

# Languages kept as separate categories.
COMMON_LANGUAGES = ("English", "Spanish", "Chinese", "Arabic", "Vietnamese")

# Broad groups of service codes, admission types and admission locations.
SERVICE_GROUPS = {
    "Medical": ("MED", "CMED", "NMED", "OMED"),
    "Surgical": ("SURG", "NSURG", "VSURG", "TSURG", "CSURG", "PSURG"),
    "Specialized": ("ORTHO", "ENT", "GU", "GYN", "EYE", "DENT", "OBS"),
}
ADMISSION_TYPE_GROUPS = {
    "Urgent": ("URGENT", "EW EMER.", "DIRECT EMER."),
    "Observation": (
        "EU OBSERVATION",
        "OBSERVATION ADMIT",
        "DIRECT OBSERVATION",
        "AMBULATORY OBSERVATION",
    ),
    "Planned": ("ELECTIVE", "SURGICAL SAME DAY ADMISSION"),
}
ADMISSION_LOCATION_GROUPS = {
    "Referrals": ("PHYSICIAN REFERRAL", "CLINIC REFERRAL", "WALK-IN/SELF REFERRAL"),
    "External Transfers": (
        "TRANSFER FROM HOSPITAL",
        "TRANSFER FROM SKILLED NURSING FACILITY",
    ),
    "Internal Procedural Transfers": (
        "PACU",
        "PROCEDURE SITE",
        "INTERNAL TRANSFER TO OR FROM PSYCH",
        "AMBULATORY SURGERY TRANSFER",
    ),
}

# Indicators that are too rare to serve as features.
RARE_INDICATORS = (
    "admission_location_INFORMATION NOT AVAILABLE",
    "insurance_No charge",
)
