"""Code sets for the twelve diseases in the patient table."""

from importlib import resources

from wardline.sources.dictionaries import parse_code_sets

# diseases.json lists the undotted ICD-10 codes of each disease.
DISEASES = parse_code_sets(
    resources.files(__package__).joinpath("diseases.json").read_text(encoding="utf-8")
)

# Any of these conditions counts as cardiovascular history.
CARDIOVASCULAR = (
    "ischemic_heart_disease",
    "atrial_fibrillation",
    "heart_failure",
    "pacemaker",
    "coronary_bypass",
    "prior_stroke",
)

# Report labels for `cv_history`.
CV_LABELS = {0: "No CV history", 1: "CV history"}
