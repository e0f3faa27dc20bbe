"""Defaults shared across jobs."""

# Fraction of each user's ratings held out for testing, taken from the most recent.
TEST_RATIO = 0.2

# Minimum star rating for a movie to count as liked, and as relevant during evaluation.
MIN_LIKED_RATING = 4

# Sizes of a user-facing list and of a candidate list for a downstream stage.
SHORT_LIST_SIZE = 10
LONG_LIST_SIZE = 1000

# Dimensions of sentence-encoder vectors, and of plot embeddings after dimensionality reduction.
ENCODER_WIDTH = 768
EMBEDDING_WIDTH = 64

# Scores are compared at this many decimals, so floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9

# Sampling by movie keeps about one in this many movies.
SAMPLE_ONE_IN = 10

SEED = 42
