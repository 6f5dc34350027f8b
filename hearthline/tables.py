"""Names of the tables in a namespace."""

# Medallion layers.
RAW = "raw"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
LOCALITY_LOOKUP = "locality_lookup"

# Market summaries.
BY_LOCALITY = "by_locality"
BY_PROPERTY_TYPE = "by_property_type"
CORRELATIONS = "correlations"

# Model registry.
TRAINING_RUNS = "training_runs"
MODEL_VERSIONS = "model_versions"
ALIAS_EVENTS = "alias_events"
SAVED_MODELS = "saved_models"
VALIDATION_LOG = "validation_log"

# Scoring.
PREDICTIONS = "predictions"
PREDICTIONS_CSV = "predictions_csv"
FORM_PREDICTIONS = "form_predictions"
UPLOAD_INTAKE = "upload_intake"
UPLOAD_PREDICTIONS_CSV = "upload_predictions_csv"

# Streaming outputs.
LIVE_LOCALITY_SUMMARY = "live_locality_summary"
LIVE_PREDICTIONS = "live_predictions"
LIVE_UPLOAD_PREDICTIONS = "live_upload_predictions"
UPLOAD_RECEIPTS = "upload_receipts"
REQUEST_MONITOR = "request_monitor"
