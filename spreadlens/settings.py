"""Constants that define the success metrics, features and model searches.

They are parameters of the jobs; the defaults below are the values the
metrics are defined with.
"""

from __future__ import annotations

from dataclasses import dataclass

# Credit weight of each interaction type: retweet, quote, reply.
INTERACTION_WEIGHTS = {"RT": 1.0, "QT": 1.0, "RP": 0.5}

# Weight of the reply counter in the engagement sum E = RT + 0.5 * reply + quote.
REPLY_ENGAGEMENT_WEIGHT = 0.5

# Weights of the normalized metrics in the composite score AVG_M.
COMPOSITE_WEIGHTS = {
    "rs_normalized": 1.0,
    "rsa_normalized": 1.0,
    "visibility_normalized": 0.4,
    "md_normalized": 1.0,
    "pd_normalized": 1.0,
}

# The five success metrics, as stored-post columns.
METRICS = ("md", "rs", "rsa", "visibility_value", "pd")

# Normalized column of each metric.
NORMALIZED = {
    "rs": "rs_normalized",
    "rsa": "rsa_normalized",
    "visibility_value": "visibility_normalized",
    "md": "md_normalized",
    "pd": "pd_normalized",
}

# Regression targets the models learn: the five normalized metrics and AVG_M.
REGRESSION_TARGETS = (
    "rs_normalized",
    "rsa_normalized",
    "visibility_normalized",
    "md_normalized",
    "pd_normalized",
    "avg_m",
)

# Fixed success cut-off on AVG_M used by the original corpus ("top 20%").
LEGACY_SUCCESS_THRESHOLD = 5.3632738945161846e-05

# Default quantile for the success cut-off: the top fifth counts as success.
SUCCESS_QUANTILE = 0.8

# Hours (UTC, inclusive) of the four dayparts; hours 0-6 set no flag.
DAYPARTS = {
    "morning": (7, 12),
    "midday": (13, 15),
    "afternoon": (16, 20),
    "night": (21, 23),
}

# Model input, in order.
FEATURE_COLUMNS = (
    "characters_scaled",
    "followers_scaled",
    "verified",
    "has_url",
    "has_hashtags",
    "has_mentions",
    "rp",
    "qt",
    "terms_scaled",
    "morning",
    "midday",
    "afternoon",
    "night",
)

# Unscaled ten-feature variant, in order (the nine-feature one drops has_coordinates).
RAW_FEATURE_COLUMNS = (
    "characters",
    "followers",
    "verified",
    "has_url",
    "has_hashtags",
    "has_mentions",
    "has_coordinates",
    "rp",
    "qt",
    "minute_of_day",
)

# Seed of the reproducible splits and of every randomized fit.
SPLIT_SEED = 5

# Lookalike search: number of anchors, minimum score, tolerances.
LOOKALIKE_ANCHORS = 20
LOOKALIKE_MIN_SCORE = 9
LOOKALIKE_CHARACTER_GAP = 15
LOOKALIKE_TERM_GAP = 3

# Number of posts per metric in the rank report.
RANK_REPORT_TOP = 10


@dataclass(frozen=True)
class Grid:
    """A parameter grid, as lists of values in search order."""

    axes: tuple[tuple[str, tuple], ...]


# Penalized linear regression: mixing x penalty x tolerance, maxIter 10 (36 fits).
LINEAR_GRID = Grid(
    (
        ("elasticNetParam", (1.0, 0.6, 0.2)),
        ("regParam", (1.0, 0.6, 0.2)),
        ("tol", (1.0, 0.6, 0.2, 0.0)),
    )
)

# Generalized linear regression: penalty x tolerance x (family, link), maxIter 10 (48 fits).
GLM_GRID = Grid(
    (
        ("regParam", (1.0, 0.6, 0.2)),
        ("tol", (1.0, 0.6, 0.2, 0.0)),
        (
            "family_link",
            (("poisson", "identity"), ("poisson", "sqrt"), ("poisson", "log"), ("gaussian", "identity")),
        ),
    )
)

# Random forest: trees x depth x subsampling rate (48 fits).
FOREST_GRID = Grid(
    (
        ("numTrees", (40, 20, 10, 5)),
        ("maxDepth", (10, 6, 2, 0)),
        ("subsamplingRate", (1.0, 0.66, 0.33)),
    )
)

# Three-fold search over linear regressions: mixing x penalty x tolerance (27 candidates).
KFOLD_GRID = Grid(
    (
        ("elasticNetParam", (1.0, 0.6, 0.2)),
        ("regParam", (1.0, 0.6, 0.2)),
        ("tol", (1.0, 0.6, 0.2)),
    )
)

MAX_ITER = 10
