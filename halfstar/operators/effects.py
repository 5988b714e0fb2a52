"""Baseline effect models: ``rating ~ mu + b_item + b_user (+ more keys)``.

Effects are fitted one after another, each on what the earlier ones leave:
``b = sum(residual) / (n + lam)`` per key, the shrunken mean residual
(``lam = 0`` gives the plain mean).  This is not a joint least-squares fit.
Each fit is one grouped aggregate with partial aggregation before the
shuffle, so a film holding a large share of the rows is summed map-side.
Effect tables join back to the facts with AQE choosing a broadcast when the
table is small at run time and a skew-split sort-merge join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_mean(df: DataFrame, rating: str = "rating") -> float | None:
    """Mean of ``rating``; one scalar, kept as a literal so Catalyst folds it."""
    return df.agg(F.avg(rating)).first()[0]


def fit_effect(df: DataFrame, key: str | list[str], residual: F.Column, lam: float = 0.0,
               name: str = "b") -> DataFrame:
    """Per key: ``name = sum(residual) / (n + lam)`` and ``n``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        (F.sum(residual) / (F.count("*") + F.lit(float(lam)))).alias(name),
        F.count("*").alias("n"),
    )


@dataclass
class EffectModel:
    """A mean and an ordered list of effect tables ``(key columns, column, table)``."""

    mu: float
    effects: list[tuple[list[str], str, DataFrame]] = field(default_factory=list)

    def residual(self, df: DataFrame, upto: int | None = None, rating: str = "rating") -> DataFrame:
        """``df`` with the effects joined and ``_e = rating - mu - effects``."""
        out = df
        e = F.col(rating) - F.lit(self.mu)
        for keys, name, table in self.effects[:upto]:
            out = out.join(table.select(*keys, name), keys, "left")
            e = e - F.coalesce(F.col(name), F.lit(0.0))
        return out.withColumn("_e", e)

    def add(self, df: DataFrame, key: str | list[str], lam: float, name: str,
            rating: str = "rating") -> "EffectModel":
        """Fit one more effect on the residual of the current model."""
        keys = [key] if isinstance(key, str) else list(key)
        base = self.residual(df.select(*set(keys + [k for ks, _, _ in self.effects for k in ks] + [rating])),
                             rating=rating)
        table = fit_effect(base, keys, F.col("_e"), lam, name)
        return EffectModel(self.mu, self.effects + [(keys, name, table)])

    def predict(self, rows: DataFrame, out: str = "pred", cold_start: str = "null") -> DataFrame:
        """``out = mu + sum of effects``.  A key without an effect makes the
        prediction NULL, or contributes 0 with ``cold_start='zero'``."""
        res = rows
        p = F.lit(self.mu)
        for keys, name, table in self.effects:
            res = res.join(table.select(*keys, name), keys, "left")
            p = p + (F.coalesce(F.col(name), F.lit(0.0)) if cold_start == "zero" else F.col(name))
        names = [name for _, name, _ in self.effects]
        return res.withColumn(out, p).drop(*names)

    def table(self, name: str) -> DataFrame:
        for _, n, t in self.effects:
            if n == name:
                return t
        raise KeyError(name)


def fit_bias_model(df: DataFrame, steps: list[tuple[str | list[str], float, str]],
                   rating: str = "rating") -> EffectModel:
    """Fit ``mu`` then each ``(key, lam, name)`` in order on the residual."""
    model = EffectModel(global_mean(df, rating))
    for key, lam, name in steps:
        model = model.add(df, key, lam, name, rating)
    return model


def item_user_model(df: DataFrame, lam_i: float = 0.0, lam_u: float = 0.0) -> EffectModel:
    """Film effect ``b_i`` then user effect ``b_u``."""
    return fit_bias_model(df, [("item_id", lam_i, "b_i"), ("user_id", lam_u, "b_u")])
