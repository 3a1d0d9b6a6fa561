"""Default thresholds, list lengths and model hyperparameters."""

# Exclusive lower bounds on the number of ratings a film needs to enter a chart or be recommended.
CHART_MIN_RATINGS = 500
RECOMMEND_MIN_RATINGS = 200

# Lengths of the chart, the shortlist that new users rate, and each user's recommendation list.
CHART_LENGTH = 20
SHORTLIST_LENGTH = 50
LIST_LENGTH = 20

# Weights and seed for the train/validation/test split.
SPLIT_WEIGHTS = (6, 2, 2)
SPLIT_SEED = 0

# ALS model: candidate ranks, default rank and training hyperparameters.
RANKS = (4, 8, 12)
RANK = 8
ITERATIONS = 5
REGULARISATION = 0.1
MODEL_SEED = 5

# Range of stored star ratings, and the minimum rating for a film to count as liked.
RATING_SCALE = (0.5, 5.0)
MIN_LIKED_RATING = 4.0

# Sign-up form: rating range, and the number of distinct films a new user is asked to rate.
SIGNUP_SCALE = (1.0, 5.0)
SIGNUP_MIN_ITEMS = 10
