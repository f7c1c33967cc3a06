"""Propensity workflow: features, labels, split, training, leaderboard, scoring.

A :class:`PropensityWorkspace` trains and scores against one
:class:`~retailstar.sources.tables.TableStore`, which outlives the run: the best
model as one reloadable ``PipelineModel``, a leaderboard that each training run
appends to, and the score table that each scoring run replaces. Features derive
from stored customer months, so no fit or evaluation reads the lines again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import cached_property
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators import features as feat
from retailstar.operators import propensity as prop
from retailstar.plans.star_model import (
    SalesStar,
    customer_days,
    customer_months,
    latest_sale_date,
    star_totals,
)
from retailstar.sources.storage import new_workspace
from retailstar.sources.tables import TableStore

FORWARD_INPUTS = ["total_purchases", "total_revenue", "recency_days"]


def stored_months(star: SalesStar, until: Column | None = None) -> DataFrame:
    """The lines combined per customer and month, written once so that every later use reads few, narrow rows."""
    months = customer_months(star, until)
    path = new_workspace(months.sparkSession, "customer_months")
    months.write.parquet(path)
    return months.sparkSession.read.parquet(path)


def _customers(star: SalesStar) -> DataFrame | None:
    """The customer dimension where customer months name customers by key."""
    return None if star.has_clean_lines else star.dim_customer


def customer_features(star: SalesStar, until: Column | None = None) -> DataFrame:
    """The feature table, as it was on the date ``until`` if given."""
    months = stored_months(star, until)
    return feat.customer_features(months, months.agg(F.max("ultima")).scalar(), _customers(star))


def feature_history(star: SalesStar) -> DataFrame:
    """The feature table at every month's end, labelled by what each customer did next."""
    return feat.feature_history(stored_months(star), _customers(star))


def forward_labels(star: SalesStar) -> DataFrame:
    return feat.forward_labels(customer_days(star), latest_sale_date(star))


def customer_category_preferences(star: SalesStar) -> DataFrame:
    both = star_totals(star, "product", ["categoria", "marca"], ["sk_cliente"]).select("sk_cliente", "categoria", "marca", "linhas")
    by_category = both.groupBy("sk_cliente", "categoria").agg(F.sum("linhas").alias("linhas"))
    by_brand = both.groupBy("sk_cliente", "marca").agg(F.sum("linhas").alias("linhas"))
    return feat.customer_category_preferences(by_category, by_brand)


def customer_purchase_trend(star: SalesStar) -> DataFrame:
    return feat.customer_purchase_trend(customer_days(star))


def customer_weekday_preference(star: SalesStar) -> DataFrame:
    return feat.customer_weekday_preference(customer_days(star))


def customer_labels(star: SalesStar) -> DataFrame:
    return feat.customer_labels(customer_days(star), latest_sale_date(star))


def scaled_features(star: SalesStar) -> DataFrame:
    return prop.scaled_inputs(customer_features(star), feat.MODEL_INPUTS)


BEST_MODEL = "best_model"
LEADERBOARD = "model_leaderboard"
SCORES = "customer_purchase_scores"


@dataclass
class PropensityWorkspace:
    """Training and scoring of one state of the sales data, with stored results under ``store``."""

    star: SalesStar
    store: TableStore

    @cached_property
    def customers(self) -> DataFrame:
        """Every customer with features, label and side of the split, stored and read back."""
        rows = prop.assign_split(customer_features(self.star).withColumn("label", feat.purchase_label()))
        return self.store.replace("labelled_customers", rows)

    def split_balance(self) -> DataFrame:
        return prop.split_balance(self.customers)

    def train(self) -> DataFrame:
        """Train the candidates, store the best one and append this run to the leaderboard; return its rows."""
        train, test = (self.customers.where(F.col("split") == side) for side in ("train", "test"))
        trained = prop.train_candidates(train, test, feat.MODEL_INPUTS)
        self.store.save_model(BEST_MODEL, prop.best_of(trained).model)
        board = prop.leaderboard(self.store.spark, trained, feat.MODEL_INPUTS)
        self.store.append(LEADERBOARD, board.withColumn("trained_at", F.lit(datetime.now(timezone.utc))))
        return board.select("model", "auc", "accuracy", "n_features", "is_best")

    def score(self) -> DataFrame:
        """Score every customer with the stored model, whichever run trained it, and replace the score table.

        Nothing is trained here: without a stored model this raises a ``LookupError``.
        """
        model = self.store.load_model(BEST_MODEL)
        scored = prop.score(model, self.customers, feat.MODEL_INPUTS, keep=["sk_cliente", "nome_completo", "label"])
        out = scored.select(
            "sk_cliente", "nome_completo", "label", "prediction",
            F.round(F.col("probability"), 4).alias("purchase_probability"),
        )
        return self.store.replace(SCORES, out)


def scheduled_scoring(star: SalesStar, files: DataFrame, store: TableStore, model_age_days: int = 60) -> DataFrame:
    """Score today's customers with the model trained ``model_age_days`` ago.

    The first run sees the files that had landed by then: it trains, stores the
    best model and writes the score table. The second sees every file, trains
    nothing, loads that model and replaces the score table, new customers
    included. Labels are those of the second run's lines.
    """
    trained_at = files.agg(F.max("landed_at")).scalar() - F.make_dt_interval(F.lit(model_age_days))
    known = files.where(F.col("landed_at") <= trained_at).select("source_file")
    first = PropensityWorkspace(star.of_files(known), store)
    first.train()
    first.score()
    return PropensityWorkspace(star, store).score()


MONTHLY_MODELS = "monthly_models"


def monthly_retraining(history: DataFrame, store: TableStore, horizon_days: int = 60, parallelism: int = 4) -> DataFrame:
    """Each month, train on the snapshots whose outcome was known by then and test on what followed.

    ``history`` is a stored :func:`feature_history`. A month is tested if its own
    outcome is known and at least one snapshot is ``horizon_days`` older. One
    logistic regression per month is fitted, with its scaling, on the older
    snapshots alone, and stored as ``<monthly_models>/<snapshot date>``. The loop
    runs over months, not data; ``parallelism`` months are worked on at a time.
    """
    spark = store.spark
    months = {
        row.snapshot_date: row
        for row in history.groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("label").alias("labelled"), F.sum("label").alias("buyers"))
        .collect()
    }
    horizon = timedelta(days=horizon_days)
    tested = [day for day in sorted(months) if months[day].labelled and min(months) <= day - horizon]
    folder = store.new_folder(MONTHLY_MODELS)

    def evaluate(day: date) -> tuple:
        month = months[day]
        known = history.where(F.col("snapshot_date") <= day - horizon)
        model = prop.fit(known, feat.MODEL_INPUTS, prop.candidates()["logistic_regression"])
        model.write().save(f"{folder}/{day}")
        auc, accuracy = prop.evaluate(model.transform(prop.numeric(history.where(F.col("snapshot_date") == day), feat.MODEL_INPUTS)))
        both = 0 < month.buyers < month.rows
        return day, sum(months[d].rows for d in months if d <= day - horizon), month.rows, auc if both else None, accuracy

    with ThreadPool(parallelism) as pool:
        rows = pool.map(inheritable_thread_target(spark)(evaluate), tested, chunksize=1)
    if rows:
        store.publish(MONTHLY_MODELS, folder)
    schema = "snapshot_date date, linhas_treino bigint, clientes bigint, auc double, accuracy double"
    return spark.createDataFrame(rows, schema)


#: The inputs of the smaller feature set: no second product count and no monthly regularity.
SMALL_INPUTS = [
    c
    for c in feat.MODEL_INPUTS
    if c not in ("unique_products_count", "n_categories_visited", "avg_purchases_per_month", "std_purchases_per_month")
]


def feature_set_comparison(star: SalesStar, store: TableStore, horizon_days: int = 60) -> DataFrame:
    """The three classifiers with 11 and with 15 inputs, on the same customers and the same later purchases.

    Features are those known ``horizon_days`` before the data's end; the label is a
    purchase after that day. Equal scores favour the smaller set.
    """
    cutoff = F.date_sub(latest_sale_date(star), horizon_days)
    outcome = forward_labels(star).select("sk_cliente", "label")
    customers = store.replace(
        "feature_set_customers", prop.assign_split(customer_features(star, until=cutoff).join(outcome, "sk_cliente"))
    )
    train, test = (customers.where(F.col("split") == side) for side in ("train", "test"))
    sets = {"small": SMALL_INPUTS, "full": feat.MODEL_INPUTS}
    trained = [(name, m) for name, inputs in sets.items() for m in prop.train_candidates(train, test, inputs)]
    best = prop.best_of([m for _, m in trained])
    rows = [(name, m.name, len(sets[name]), m.auc, m.accuracy, m is best) for name, m in trained]
    schema = "feature_set string, model string, n_features int, auc double, accuracy double, is_best boolean"
    return store.spark.createDataFrame(rows, schema)


def top_prospects(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest purchase probability, ties by key."""
    return scores.orderBy(F.col("purchase_probability").desc(), F.col("sk_cliente").asc()).limit(k)


def score_deciles(scores: DataFrame) -> DataFrame:
    """Customers, observed label rate and mean probability per probability band."""
    band = F.least(F.floor(F.col("purchase_probability") * 10), F.lit(9)).cast("int")
    return (
        scores.groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.avg(F.col("label").cast("double")).alias("label_rate"),
            F.avg("purchase_probability").alias("avg_probability"),
        )
        .orderBy("band")
    )


def forward_propensity(spark: SparkSession, star: SalesStar, root: str | None = None) -> DataFrame:
    """Leak-free model: history to a cut-off predicts a purchase in the next 60 days."""
    root = root or new_workspace(spark, "forward_propensity")
    labels = forward_labels(star)
    rows = prop.assign_split(labels)
    rows.write.mode("overwrite").parquet(f"{root}/training_set")
    ts = spark.read.parquet(f"{root}/training_set")
    trained = prop.train_candidates(ts.where(F.col("split") == "train"), ts.where(F.col("split") == "test"), FORWARD_INPUTS)
    best = prop.best_of(trained)
    best.model.write().overwrite().save(f"{root}/forward_model")
    prop.leaderboard(spark, trained, FORWARD_INPUTS).write.mode("append").parquet(f"{root}/leaderboard")
    model = PipelineModel.load(f"{root}/forward_model")
    scored = prop.score(model, ts, FORWARD_INPUTS, keep=["sk_cliente", "label", "split"])
    return scored.select("sk_cliente", F.col("label").cast("int").alias("label"), "split", F.col("probability").alias("purchase_probability"))
