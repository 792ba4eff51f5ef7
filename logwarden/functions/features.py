"""Numeric features of a log and reconstruction-error models written as columns.

The feature vector a reconstruction model reads has six coordinates:

    [(status - 200) / 256, responseTimeMs / 256, queryParamCount / 8,
     headerCount / 16, responseSizeBytes / 4096, 1 if method == 'POST' else 0]

Small dense models (a 6-2-6 autoencoder, a rank-k linear projection) are
expanded into plain column arithmetic with the weights as literals: scoring
then runs in generated JVM code with no Python, no UDF and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The log fields the six features are computed from.
FEATURE_FIELDS = ["status", "responseTimeMs", "queryParamCount", "headerCount", "responseSizeBytes", "method"]
FEATURE_NAMES = ["status", "responseTimeMs", "queryParamCount", "headerCount", "responseSizeBytes", "isPost"]


def feature_columns(prefix: str | None = None) -> list[Column]:
    """The six feature coordinates as DOUBLE columns (from top-level or ``prefix.`` fields)."""

    def c(name: str) -> Column:
        return F.col(f"{prefix}.{name}" if prefix else name)

    return [
        ((c("status").cast("double") - 200.0) / 256.0).alias("f_status"),
        (c("responseTimeMs").cast("double") / 256.0).alias("f_latency"),
        (c("queryParamCount").cast("double") / 8.0).alias("f_params"),
        (c("headerCount").cast("double") / 16.0).alias("f_headers"),
        (c("responseSizeBytes").cast("double") / 4096.0).alias("f_size"),
        F.when(F.coalesce(c("method") == F.lit("POST"), F.lit(False)), 1.0).otherwise(0.0).alias("f_post"),
    ]


def feature_array(prefix: str | None = None) -> Column:
    """The six features as ``array<double>``."""
    return F.array(*feature_columns(prefix))


@dataclass(frozen=True)
class DenseAutoencoder:
    """One hidden ReLU layer: x -> W2 relu(W1 x + b1) + b2."""

    w1: list[list[float]]
    b1: list[float]
    w2: list[list[float]]
    b2: list[float]

    def reconstruction_error(self, x: list[Column]) -> Column:
        """Mean squared difference between x and its reconstruction."""
        hidden = [
            F.greatest(F.lit(0.0), _affine(row, x, bias)) for row, bias in zip(self.w1, self.b1)
        ]
        recon = [_affine(row, hidden, bias) for row, bias in zip(self.w2, self.b2)]
        sq = [(xi - ri) * (xi - ri) for xi, ri in zip(x, recon)]
        total = sq[0]
        for term in sq[1:]:
            total = total + term
        return total / float(len(x))


def autoencoder_error(weights: Column, x: list[Column], hidden: int = 2) -> Column:
    """Reconstruction error under a network of the shape of ``DenseAutoencoder`` whose numbers are in an array column.

    ``weights`` holds W1, b1, W2 and b2 one after the other, matrices row by row.
    """

    def layer(x: list[Column], rows: int, at: int) -> list[Column]:
        bias = at + rows * len(x)
        return [sum((weights[at + i * len(x) + j] * v for j, v in enumerate(x)), weights[bias + i]) for i in range(rows)]

    inner = [F.greatest(F.lit(0.0), v) for v in layer(x, hidden, 0)]
    back = layer(inner, len(x), hidden * (len(x) + 1))
    return sum(((a - b) * (a - b) for a, b in zip(x, back, strict=True)), F.lit(0.0)) / len(x)


def _affine(weights: list[float], x: list[Column], bias: float) -> Column:
    out = F.lit(float(bias))
    for w, xi in zip(weights, x):
        if w != 0:
            out = out + F.lit(float(w)) * xi
    return out


# A fixed 6-2-6 network used to score logs without the service (binary fractions,
# so every sum is exact in any order).
FIXED_AUTOENCODER = DenseAutoencoder(
    w1=[[0, 0, 0.5, 0.5, 0.5, 0], [0.5, 0, 0, 0, 0, -0.5]],
    b1=[-0.25, 0],
    w2=[[0, 2], [0, 0], [0.5, 0], [0.5, 0], [1, 0], [0, 0]],
    b2=[0, 0.1875, 0, 0.25, 0, 0.5],
)
