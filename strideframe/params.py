"""Default parameters of the activity-recognition jobs.

The defaults are the standard settings of the activity-recognition method;
callers can override every one of them.
"""

# A series is used for training when it holds strictly more readings than this.
MIN_SAMPLES = 100
# Consecutive readings more than this many nanoseconds apart start a new session (100 ms).
GAP_NS = 100_000_000
# Window length in nanoseconds (5 s).
WINDOW_NS = 5_000_000_000
# A reading is a peak when its truncated y exceeds this share of the window's largest y.
PEAK_RATIO = 0.9
# Share of labelled windows used for training.
TRAIN_FRACTION = 0.6

# Model settings: gini trees of depth 9 with 32 bins; forests of 10 trees.
NUM_CLASSES = 6
TREE_IMPURITY = "gini"
TREE_MAX_DEPTH = 9
TREE_MAX_BINS = 32
FOREST_NUM_TREES = 10
FOREST_SEED = 12345
FOREST_SUBSET_STRATEGY = "auto"

# Default seed of the repeatable splits and samples of this library.
SPLIT_SEED = 42

# Time chunk used to spread one long series over many tasks (1 hour). Within a
# series timestamps are unique, so a chunk holds at most chunk length times the
# sampling rate readings, however large the series is.
CHUNK_NS = 3_600_000_000_000

# Readings of more than this many bytes as stored are spread over one task for each
# TASK_INPUT_BYTES when they are cut into sessions: some 300,000 readings in a task.
LARGE_INPUT_BYTES = 64_000_000
TASK_INPUT_BYTES = 8_000_000

# Windows in a stretch, in which all readings of a window lie together: one reading in so many
# is listed twice, and a reading is compared with about so many windows of each anchoring.
STRETCH_WINDOWS = 12

# Live readings arriving more than this long after their sample time are too late (2 h).
LIVE_LATE_NS = 7_200_000_000_000
