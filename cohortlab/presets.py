"""Schema facts, codebooks, bands and domain rules of the cardiac screening tables.

Operators take these as arguments; nothing in the operators is tied to them.
"""

from __future__ import annotations

# The 13 exam measurements in the order of the classic heart-screening layout.
FEATURES = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach",
            "exang", "oldpeak", "slope", "ca", "thal"]
LABEL = "target"
MEASURES = FEATURES + [LABEL]

# Columns of a delivered exam row, in file order.
EXAM_COLUMNS = ["exam_id", "patient_id", "site_code", "exam_ts", "ingested_at", "revision",
                "device"] + MEASURES + ["note"]

# Coded columns explored one by one, and the outcome label.
CODED = ["sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal"]

# Measures where a 0 stands for a missing value.
ZERO_IS_MISSING = ["trestbps", "chol"]

# Codebooks: explicit code -> label branches, then the catch-all label for every
# other code and for null. Labels are exact strings.
SEX_MALE_FIRST = ({1: "Male"}, "Female")
SEX_FEMALE_FIRST = ({0: "Female"}, "Male")
CHEST_PAIN = ({0: "Typical angina", 1: "Atypical angina", 2: "Non-anginal pain"}, "Asymptomatic")
FASTING_SUGAR = ({1: "True"}, "False")
RESTING_ECG = ({0: "Normal", 1: "Abnormality"}, "Left Ventricular Hypertrophy")
EXERCISE_ANGINA = ({0: "Not Induced"}, "Induced")
ST_SLOPE = ({0: "Upsloping", 1: "Flat"}, "Downsloping")
OUTCOME = ({0: "No Disease"}, "Has Disease")

# Age bands: half-open [lo, hi) ranges, then the catch-all (ages below 29, absurd
# ages and null age all fall in it).
AGE_BANDS = ([(29, 40, "Young Ages"), (40, 55, "Middle Ages")], "Elderly Ages")

# Documented code sets of the coded columns.
CODE_DOMAINS = {
    "sex": [0, 1], "cp": [0, 1, 2, 3], "fbs": [0, 1], "restecg": [0, 1, 2],
    "exang": [0, 1], "slope": [0, 1, 2], "ca": [0, 1, 2, 3, 4], "thal": [0, 1, 2, 3],
    "target": [0, 1],
}

# Plausible inclusive value ranges used by exam validation.
VALID_RANGES = {
    "age": (1, 120), "sex": (0, 1), "cp": (0, 3), "trestbps": (50, 250), "chol": (50, 700),
    "fbs": (0, 1), "restecg": (0, 2), "thalach": (40, 250), "exang": (0, 1), "oldpeak": (0, 10),
    "slope": (0, 2), "ca": (0, 4), "thal": (0, 3), "target": (0, 1),
}

# Registered sex as typed in the registry, normalised (trim, lower case) to a code.
REGISTERED_SEX = {"m": 1, "male": 1, "f": 0, "female": 0}

# Histogram columns and their bin counts.
HISTOGRAMS = [("age", 10), ("trestbps", 10), ("chol", 10), ("thalach", 10),
              ("oldpeak", 10), ("target", 2)]

# Keyed split: seed text and the share of buckets (out of 100) that train.
SPLIT_SEED = 42
TRAIN_PERCENT = 70

# Default decision tree settings (Spark ML's defaults, stated so they are visible).
TREE_PARAMS = {"impurity": "gini", "maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1,
               "minInfoGain": 0.0}
