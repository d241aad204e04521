"""Fixed labels and defaults of the talk catalog application (user-facing texts are Italian)."""

# Subject given to a talk none of whose tags the taxonomy maps.
FALLBACK_SUBJECT = "Interdisciplinare"

# Recommendation reasons: the prefix is followed by the first shared subject.
REASON_SHARED_PREFIX = "Scelto perché affine a "
REASON_COMMUNITY = "Consigliato dalla community"

# Assignment date used when a request omits the date key.
DEFAULT_ASSIGNMENT_DATE = "2026-01-06"

# Display defaults: unknown teacher, unknown talk title.
UNKNOWN_TEACHER = "Sconosciuto"
UNKNOWN_TALK_TITLE = "Talk Sconosciuto"

# Outcome statuses of requests.
OK = "ok"
MISSING_FIELD = "missing_field"
OUT_OF_RANGE = "out_of_range"
NOT_FOUND = "not_found"
MALFORMED = "malformed"

# Accepted rating range, inclusive.
MIN_RATING = 1.0
MAX_RATING = 10.0
