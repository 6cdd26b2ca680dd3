"""Row-by-row reference implementations, written for clarity rather than speed."""

import statistics
from collections.abc import Sequence


def compute_last_bar_indicators(
    closes: Sequence[float], period: int = 5, rsi_period: int = 14
) -> dict[str, float | None]:
    deltas = [0.0] + [
        current - previous for previous, current in zip(closes, closes[1:])
    ]
    avg_gain = sum(max(delta, 0) for delta in deltas[-rsi_period:]) / rsi_period
    avg_loss = sum(max(-delta, 0) for delta in deltas[-rsi_period:]) / rsi_period
    return {
        "returns": deltas[-1] / closes[-1] if closes[-1] else None,
        "volatility": (
            statistics.stdev(closes[-period:]) if len(closes) >= period else 0.0
        ),
        "rsi": (
            100 - 100 / (1 + avg_gain / (avg_loss + 1e-10))
            if len(closes) >= rsi_period
            else 0.0
        ),
        "ma_5": (
            statistics.fmean(closes[-period:])
            if len(closes) >= period
            else float(closes[0])
        ),
    }


def forest_predictor(nodes: Sequence[dict]):
    """Return a function that maps a feature vector to the mean of the trees' predictions."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    roots = [node for node in nodes if node["node_depth"] == 0]

    def predict_tree(node: dict, features: Sequence[float]) -> float:
        while not node["is_leaf"]:
            node = nodes_by_id[
                (
                    node["left_id"]
                    if features[node["feature_index"]] <= node["threshold"]
                    else node["right_id"]
                )
            ]
        return node["node_value"]

    return lambda features: statistics.fmean(
        predict_tree(root, features) for root in roots
    )
