"""Sequential additive effects: fitting, storing and scoring.

The model predicts a rating as a global mean plus one effect per key::

    mu     = mean rating over the training rows
    b_k[v] = mean over training rows with key_k = v of
             (rating - mu - b_1 - ... - b_(k-1)),  a missing earlier effect counting 0

with the keys fitted one after another, in a fixed order: item, user (only
users with more than three rows), then features of the catalogue row (release
year, title spaces, genre separators, title length, whole genre string).  A
null key value forms one group of its own.

Missing effects (a user with too few rows, a key value never seen) are handled
in one of two modes:

* ``"zero"`` (the default): a missing effect counts 0, in fitting and in
  every prediction.
* ``"propagate"``: the behaviour of the original analysis, kept to measure
  what it costs.  A group whose rows include one with a missing earlier
  effect gets a missing effect itself, and so do later groups that such rows
  reach.  At scoring, the two-effect prediction and the final prediction
  count missing effects as 0, while the one-effect prediction and the
  three- to six-effect predictions are missing; a missing gate makes the
  final prediction missing.

Fitting reads the training rows in three passes, whatever the number of
catalogue effects:

1. one aggregate per item (row count and rating sum) gives ``mu`` and the
   item effect;
2. the item effect is looked up per row and one aggregate per user gives the
   user effect;
3. the user effect is looked up per row and one aggregate per
   (item, catalogue features) gives the residual sums of a *rollup*.

Every later effect depends only on catalogue features, so the remaining
effects are fitted on the rollup (one row per distinct feature combination),
subtracting ``rows * effect`` of each earlier effect; the training rows are
not read again.  Partial aggregates run before every shuffle, so a hot item
or a hot user reaches the shuffle as one row per task.

Each effect table is written to the model folder as it is fitted.  Later
steps read the written tables, so plans stay small and a lost executor only
repeats the current step.  Lookups of effect tables are equi-joins: a table
is broadcast when its measured size is within the limits of
``can_broadcast``, and otherwise joined by shuffle, with adaptive execution
splitting partitions of hot keys.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.scoring import finalize_prediction_sql
from reelfit.functions.text import FEATURE_SQL, feature_exprs, feature_select_list
from reelfit.operators.relational import can_broadcast, fits_broadcast
from reelfit.session import run_folder, write_measured, write_observed, write_table


@dataclass(frozen=True)
class Effect:
    """One additive effect: its name, the key column, and how it is used.

    ``more_than``: groups need more than this many training rows to get an
    effect.  ``gate``: a boolean feature; at final scoring the effect is added
    only where the gate is true (a null gate adds nothing).
    """

    name: str
    key: str
    more_than: int = 0
    gate: str | None = None


# The fitting order of the standard model.  Users need more than 3 rows; the
# whole-genre-string effect is fitted on all rows but applied only to films
# listing more than one genre.
STANDARD_EFFECTS: tuple[Effect, ...] = (
    Effect("item", "item_id"),
    Effect("user", "user_id", more_than=3),
    Effect("year", "year"),
    Effect("title_spaces", "title_spaces"),
    Effect("genre_seps", "genre_seps"),
    Effect("title_len", "title_len"),
    Effect("genres", "genres", gate="is_multi_genre"),
)

MISSING_MODES = ("zero", "propagate")
# Under "propagate", the prefix predictions (by number of effects) that still
# count a missing effect as 0; the final prediction always does.
GUARDED_PREFIXES = (2,)

# Labels of the ladder steps: the mean, then each prefix of the unclamped sum.
PREFIX_METHODS = ("mean", "+item", "+user", "+year", "+title_spaces", "+genre_seps", "+title_len")


def sql_double(x: float) -> str:
    """A Spark SQL double literal."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def parquet_ref(path: str) -> str:
    return f"parquet.`{path}`"


def ensure_features(df: DataFrame) -> DataFrame:
    """Add any missing title/genre feature column."""
    missing = [n for n in FEATURE_SQL if n not in df.columns]
    return df.selectExpr("*", *feature_exprs(names=missing)) if missing else df


@dataclass
class EffectsModel:
    """Fitted model: ``mu`` and one stored effect table per effect.

    Each table at ``<path>/<effect name>`` has columns (key, effect, n).
    """

    path: str
    mu: float
    n_rows: int
    effects: tuple[Effect, ...]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    missing: str = "zero"
    table_rows: dict[str, int] = field(default_factory=dict)

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def broadcastable(self, name: str) -> bool:
        """Whether the stored table ``name`` is small enough to broadcast."""
        if name in self.table_rows:
            return fits_broadcast(self.table_rows[name])
        return can_broadcast(self.tables[name])

    # ----------------------------------------------------------------- storage
    def save_meta(self, spark: SparkSession) -> None:
        meta = {
            "mu": self.mu,
            "n_rows": self.n_rows,
            "effects": [e.__dict__ for e in self.effects],
            "missing": self.missing,
            "table_rows": self.table_rows,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{self.path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        effects = tuple(Effect(**e) for e in meta["effects"])
        tables = {e.name: spark.read.parquet(f"{path}/{e.name}") for e in effects}
        return cls(
            path, meta["mu"], meta["n_rows"], effects, tables,
            meta.get("missing", "zero"), meta.get("table_rows", {}),
        )

    # ----------------------------------------------------------------- output
    def long_table(self) -> DataFrame:
        """mu and every effect as rows (effect_name, key as text, effect, n)."""
        spark = next(iter(self.tables.values())).sparkSession
        parts = [
            f"SELECT 'mu' AS effect_name, CAST(NULL AS STRING) AS key, "
            f"{sql_double(self.mu)} AS effect, CAST({int(self.n_rows)} AS BIGINT) AS n"
        ]
        for e in self.effects:
            parts.append(
                f"SELECT '{e.name}', CAST({e.key} AS STRING), effect, n "
                f"FROM {parquet_ref(self.table_path(e.name))}"
            )
        return spark.sql(" UNION ALL ".join(parts))

    # ----------------------------------------------------------------- scoring
    def score(self, df: DataFrame, keep: list[str] | None = None, missing: str | None = None) -> DataFrame:
        """Add pred_1..pred_6 (prefix sums, unclamped), raw and pred (final).

        ``df`` needs user_id, item_id, title and genres.  ``missing`` defaults
        to the mode the model was fitted with (see the module notes); under
        "zero" a key value the model has not seen contributes 0, as does a
        null gate.  Item-side effects are resolved once per distinct (item,
        title, genres) of ``df`` into a side table, written to a new run folder
        (the model folder is not changed), and attached with one lookup; the user effect is a second
        lookup.  Each lookup table is broadcast when its measured rows and
        text bytes are within the limits of ``can_broadcast``, so the rows of
        ``df`` are not shuffled for it; a larger one is joined by shuffle,
        with adaptive execution splitting hot keys.
        """
        mode = missing or self.missing
        if mode not in MISSING_MODES:
            raise ValueError(f"missing must be one of {MISSING_MODES}, not {mode!r}")
        item_e, user_e, *feature_effects = self.effects
        keep = list(df.columns) if keep is None else keep
        joins, side_cols = [], []
        for i, e in enumerate(feature_effects):
            joins.append(
                f"LEFT JOIN {parquet_ref(self.table_path(e.name))} f{i} ON s.{e.key} <=> f{i}.{e.key}"
            )
            side_cols.append(f"f{i}.effect AS e_{e.name}")
            if e.gate:
                side_cols.append(f"s.{e.gate} AS g_{e.name}")
        side = f"""
            SELECT s.{item_e.key}, s.title, s.genres, it.effect AS e_{item_e.name}
                   {"".join(", " + c for c in side_cols)}
            FROM (SELECT {item_e.key}, title, genres, {feature_select_list()}
                  FROM (SELECT DISTINCT {item_e.key}, title, genres FROM {{df}})) s
            LEFT JOIN {parquet_ref(self.table_path(item_e.name))} it
              ON s.{item_e.key} = it.{item_e.key}
            {" ".join(joins)}
        """
        spark = df.sparkSession
        side_table, side_rows, side_text = write_measured(
            spark.sql(side, df=df), f"{run_folder(spark, 'score')}/side", ("title", "genres")
        )
        user_table = self.tables.get(user_e.name)
        if user_table is None:
            user_table = self.tables[user_e.name] = spark.read.parquet(self.table_path(user_e.name))
        small = ["side"] if fits_broadcast(side_rows, side_text) else []
        if self.broadcastable(user_e.name):
            small.append("u")
        hint = f"/*+ BROADCAST({', '.join(small)}) */" if small else ""
        ordered = [item_e, user_e, *feature_effects]
        value = {e.name: ("u.effect" if e is user_e else f"side.e_{e.name}") for e in ordered}

        def term(e: Effect, guarded: bool, final: bool = False) -> str:
            v = f"coalesce({value[e.name]}, 0D)" if guarded else value[e.name]
            if final and e.gate:
                gate = f"side.g_{e.name}"
                on_null = "0D" if mode == "zero" else "CAST(NULL AS DOUBLE)"
                return f"CASE WHEN {gate} IS NULL THEN {on_null} WHEN {gate} THEN {v} ELSE 0D END"
            return v

        mu = sql_double(self.mu)
        preds = []
        for k in range(1, len(ordered)):
            guarded = mode == "zero" or k in GUARDED_PREFIXES
            preds.append(f"{' + '.join([mu, *(term(e, guarded) for e in ordered[:k])])} AS pred_{k}")
        raw = " + ".join([mu, *(term(e, True, final=True) for e in ordered)])
        keep_sql = ", ".join(f"d.{c}" for c in keep)
        query = f"""
            WITH scored AS (
              SELECT {hint} {keep_sql}, {", ".join(preds)}, {raw} AS raw
              FROM {{df}} d
              LEFT JOIN {{side}} side
                ON d.{item_e.key} = side.{item_e.key}
               AND d.title <=> side.title AND d.genres <=> side.genres
              LEFT JOIN {{users}} u
                ON d.{user_e.key} = u.{user_e.key}
            )
            SELECT *, {finalize_prediction_sql("raw")} AS pred FROM scored
        """
        return spark.sql(query, df=df, side=side_table, users=user_table.select(user_e.key, "effect"))


def fit_effects(
    training: DataFrame,
    path: str,
    effects: tuple[Effect, ...] = STANDARD_EFFECTS,
    missing: str = "zero",
) -> EffectsModel:
    """Fit mu and the sequential effects on ``training`` and store them at ``path``.

    ``effects[0]`` must be keyed by the item column and ``effects[1]`` by the
    user column; every later key must be a feature of the catalogue row (a
    function of title and genres), which ``training`` carries or which is
    derived here.  ``missing`` says how missing earlier effects count (see
    the module notes).
    """
    if missing not in MISSING_MODES:
        raise ValueError(f"missing must be one of {MISSING_MODES}, not {missing!r}")
    spark = training.sparkSession
    training = ensure_features(training)
    item_e, *rest = effects
    item = item_e.key

    # Pass 1: count and rating sum per item.  mu and the item effect both
    # follow from this small table, so the rows are read once for both; the
    # totals behind mu are observed while the table is written.
    sums, totals = write_observed(
        spark.sql(
            f"SELECT {item}, count(*) AS n, sum(rating) AS s FROM {{t}} GROUP BY {item}", t=training
        ),
        f"{path}/_item_sums",
        n=F.sum("n"),
        s=F.sum("s"),
    )
    n_rows = int(totals["n"] or 0)
    mu = float(totals["s"] / totals["n"]) if n_rows else 0.0
    model = EffectsModel(path, mu, n_rows, tuple(effects), missing=missing)
    MU = sql_double(mu)

    def store(name: str, query: str, **frames) -> None:
        table, rows, _ = write_measured(spark.sql(query, **frames), model.table_path(name))
        model.tables[name], model.table_rows[name] = table, rows

    # Item effect = mean rating of the item minus mu.
    store(
        item_e.name,
        f"""SELECT {item}, s / n - {MU} AS effect, n
            FROM {{sums}} WHERE n > {item_e.more_than}""",
        sums=sums,
    )
    if rest:
        user_e, *feature_effects = rest
        user = user_e.key
        item_ref = parquet_ref(model.table_path(item_e.name))
        item_hint = "/*+ BROADCAST(i) */" if model.broadcastable(item_e.name) else ""
        # Pass 2: user effect on the residual after mu and the item effect.
        user_mean = f"sum(t.rating - {MU} - coalesce(i.effect, 0D)) / count(*)"
        if missing == "propagate":
            user_mean = f"CASE WHEN count(i.effect) = count(*) THEN {user_mean} END"
        store(
            user_e.name,
            f"""SELECT {item_hint} t.{user}, {user_mean} AS effect,
                       count(*) AS n
                FROM {{t}} t LEFT JOIN {item_ref} i ON t.{item} = i.{item}
                GROUP BY t.{user} HAVING count(*) > {user_e.more_than}""",
            t=training,
        )
        if feature_effects:
            _fit_feature_effects(spark, model, training, item_e, user_e, feature_effects, MU, missing)
    model.save_meta(spark)
    return model


def _fit_feature_effects(spark, model, training, item_e, user_e, feature_effects, MU, missing) -> None:
    item, user = item_e.key, user_e.key
    keys = [e.key for e in feature_effects]
    item_ref = parquet_ref(model.table_path(item_e.name))
    user_ref = parquet_ref(model.table_path(user_e.name))
    user_hint = "/*+ BROADCAST(u) */" if model.broadcastable(user_e.name) else ""
    item_hint = "/*+ BROADCAST(i) */" if model.broadcastable(item_e.name) else ""
    # Pass 3: residual sums per distinct feature combination, with the number
    # of rows whose item or user effect is missing.
    rollup_path = f"{model.path}/_rollup"
    write_table(
        spark.sql(
            f"""WITH per_item AS (
                  SELECT {user_hint} t.{item}, {", ".join("t." + k for k in keys)}, count(*) AS w,
                         sum(t.rating) AS s_rating, sum(coalesce(u.effect, 0D)) AS s_user,
                         count_if(u.effect IS NULL) AS w_no_user
                  FROM {{t}} t LEFT JOIN {user_ref} u ON t.{user} = u.{user}
                  GROUP BY t.{item}, {", ".join("t." + k for k in keys)}
                )
                SELECT {item_hint} {", ".join("p." + k for k in keys)}, sum(p.w) AS w,
                       sum(p.s_rating - p.w * ({MU} + coalesce(i.effect, 0D)) - p.s_user) AS res,
                       sum(CASE WHEN i.effect IS NULL THEN p.w ELSE p.w_no_user END) AS w_missing
                FROM per_item p LEFT JOIN {item_ref} i ON p.{item} = i.{item}
                GROUP BY {", ".join("p." + k for k in keys)}""",
            t=training,
        ),
        rollup_path,
    )
    fitted: list[Effect] = []
    for e in feature_effects:
        joins, adjust, absent = [], ["0D"], ["false"]
        for j, prev in enumerate(fitted):
            joins.append(
                f"LEFT JOIN {parquet_ref(model.table_path(prev.name))} e{j} ON r.{prev.key} <=> e{j}.{prev.key}"
            )
            adjust.append(f"coalesce(e{j}.effect, 0D)")
            absent.append(f"e{j}.effect IS NULL")
        mean = f"sum(r.res - r.w * ({' + '.join(adjust)})) / sum(r.w)"
        if missing == "propagate":
            # A group is missing when any of its rows lacks an earlier effect.
            mean = (
                f"CASE WHEN sum(r.w_missing) = 0 AND count_if({' OR '.join(absent)}) = 0 "
                f"THEN {mean} END"
            )
        query = f"""
            SELECT r.{e.key}, {mean} AS effect,
                   sum(r.w) AS n
            FROM {parquet_ref(rollup_path)} r {" ".join(joins)}
            GROUP BY r.{e.key} HAVING sum(r.w) > {e.more_than}
        """
        model.tables[e.name] = write_table(spark.sql(query), model.table_path(e.name))
        fitted.append(e)
