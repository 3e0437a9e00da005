"""Domain constants shared by the jobs."""

# Genre value used by the catalog when a movie has no genre at all.
NO_GENRES = "(no genres listed)"

# The only valid ratings: half stars from 0.5 to 5.0.
VALID_RATINGS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Hidden-gem window: at least GEM_MIN_RATINGS and fewer than GEM_MAX_RATINGS
# ratings, with a mean strictly above GEM_MIN_MEAN.
GEM_MIN_RATINGS = 5
GEM_MAX_RATINGS = 50
GEM_MIN_MEAN = 4.0

# Catalog policy.
SCORE_MEAN_WEIGHT = 0.6
SCORE_COUNT_WEIGHT = 0.4
RECENT_PICKS = 10
RECENT_MIN_RATINGS = 10
GEM_PICKS = 10
GENRE_SECTION_SIZE = 80

# Anomaly detectors.
Z_THRESHOLD = 3.0
UNIFORM_MIN_RATINGS = 10

# Rating sessions: a gap of more than this many seconds starts a new session.
SESSION_GAP_SECONDS = 1800

SECONDS_PER_DAY = 86400
