"""Constants shared by the jobs.

Times are UTC epoch milliseconds held as longs. The defaults describe the
analysis snapshot of the July 2024 exports; every job takes them as arguments.
"""

# One day in milliseconds; a Python int so Spark literals are longs.
DAY_MS = 86_400_000

# Analysis snapshot: 2024-07-06 00:00 UTC.
AS_OF_MS = 1_720_224_000_000

# Trailing windows, in days, measured back from a user's last bet.
HORIZONS = (7, 30)

# Cohort bounds, in whole days since first / last bet (all strict).
MIN_TENURE_DAYS = 30
ACTIVE_DAYS = 30
MAX_LAPSE_DAYS = 120

# A gap longer than this breaks a betting streak or session.
STREAK_GAP_MS = DAY_MS

# Outlier filter: keep rows below mean + SIGMAS * sample std.
OUTLIER_SIGMAS = 3.0

# Seed of the train/test split and of the tree models.
SEED = 42
TEST_FRACTION = 0.2
