"""Business defaults. Each can be overridden by a parameter of the functions that use it."""

from dataclasses import dataclass
from typing import Literal

# Days without a purchase that count as churn; also the length of the feature window.
HORIZON_DAYS = 60
# Number of rolling time folds in a backtest.
FOLDS = 5
# Random seed for all model training.
SEED = 0
# Gradient boosting hyperparameters: max trees, tree depth, learning rate and bins per feature.
TREES = 100
MAX_DEPTH = 6
LEARNING_RATE = 0.3
MAX_BINS = 256
# Minimum clients per leaf. Spark's GBT has no regularization term to constrain smaller leaves.
MIN_LEAF_CLIENTS = 20
# Fraction of training clients held out as the validation set for early stopping.
VALIDATION_FRACTION = 0.2
# A client is at risk when its churn probability is strictly above this.
SCORE_THRESHOLD = 0.2
# Length in days of both the lookback window and the projection period for client value.
YEAR_DAYS = 365
# Quantile of potential revenue that separates a rating's lower tier from its upper one.
TIER_QUANTILE = 0.8
# Fraction of at-risk revenue that a contact is expected to retain.
GAIN_FACTOR = 0.5
# Assumed balanced accuracy of the model; contact costs are divided by it.
MODEL_ACCURACY = 0.78
# Exclusive upper bound on total contact spend.
BUDGET = 100_000
# Order channels that get a feature column each.
CHANNELS = ("counter", "phone", "web", "rep", "edi")
# Cardinality limit for channels inferred from the data. Exceeding it suggests free text and fails.
MAX_CHANNELS = 200


@dataclass(frozen=True)
class TierRule:
    """Assigns a tier and contact cost based on a client's rating and a revenue threshold."""

    rating: str
    side: Literal["below", "from"]
    limit: float
    cost: int
    name: str

    def __post_init__(self) -> None:
        if self.side not in ("below", "from"):
            raise ValueError(f"side must be 'below' or 'from', not {self.side!r}")
        if self.cost <= 0:
            raise ValueError(f"the contact cost of tier {self.name!r} must be positive")


# Sales tiers: rating, potential revenue threshold, cost per contact and tier name.
# Low-value difficult clients have no tier and are never contacted.
TIER_RULES = (
    TierRule("Agreeable client", "below", 10_000, 25, "Low Hanging Fruits"),
    TierRule("Agreeable client", "from", 10_000, 100, "Prime"),
    TierRule("Demanding client", "below", 9_500, 100, "Nice to Have"),
    TierRule("Demanding client", "from", 9_500, 250, "Valuable"),
    TierRule("Difficult client", "from", 9_800, 400, "High Efforts & Return"),
)

RATINGS = tuple(dict.fromkeys(rule.rating for rule in TIER_RULES))
