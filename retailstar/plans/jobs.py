"""Runnable jobs: each takes a Spark session and the folder of stored input tables.

The folder holds the landed ERP line table (``erp_sale_rows``), the drop-file
table (``erp_drop_files``) and the run log (``refresh_runs``) as Parquet. Every
job derives what it needs from these with Spark and returns a lazy DataFrame;
jobs that write take their output folder from the session's shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import clean
from retailstar.plans import audits, baskets, propensity, replay, reports
from retailstar.plans.star_model import SalesStar
from retailstar.sources import erp
from retailstar.sources.storage import new_workspace
from retailstar.sources.tables import TableStore


def _star(spark: SparkSession, data_dir: str) -> SalesStar:
    return SalesStar.from_data_dir(spark, data_dir)


# Typed and clean lines, dimensions and fact ---------------------------------


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    """Where tables and models derived from ``data_dir`` are kept from run to run."""
    return TableStore.of_data(spark, data_dir)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sale lines under the eight named rules, stored in place of the last one and read back."""
    return _store(spark, data_dir).replace("clean_sales", _star(spark, data_dir).clean_lines)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension, stored in place of the last one and read back."""
    return _store(spark, data_dir).replace("dim_customer", _star(spark, data_dir).dim_customer)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension, stored in place of the last one and read back."""
    return _store(spark, data_dir).replace("dim_product", _star(spark, data_dir).dim_product)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension, stored in place of the last one and read back."""
    return _store(spark, data_dir).replace("dim_location", _star(spark, data_dir).dim_location)


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension, stored in place of the last one and read back."""
    return _store(spark, data_dir).replace("dim_calendar", _star(spark, data_dir).dim_calendar)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact, stored in place of the last one and read back."""
    return _store(spark, data_dir).replace("fact_sales", _star(spark, data_dir).fact)


# Business reports -----------------------------------------------------------


def top_products_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product names with the highest revenue; all variants of a name pool."""
    return reports.top_products_revenue(_star(spark, data_dir))


def top_products_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product names with the highest profit."""
    return reports.top_products_profit(_star(spark, data_dir))


def top_products_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product names with the highest margin among names with positive revenue."""
    return reports.top_products_margin(_star(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category, highest first."""
    return reports.revenue_by_category(_star(spark, data_dir))


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per brand, highest first."""
    return reports.revenue_by_brand(_star(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return reports.top_customers(_star(spark, data_dir))


def customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's revenue and its share of the revenue of all fact lines."""
    return reports.customer_share(_star(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought on more than one distinct day."""
    return reports.repeat_customers(_star(spark, data_dir))


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's revenue, line count and revenue per line."""
    return reports.average_ticket(_star(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country; a country seen with two continents pools both."""
    return reports.revenue_by_country(_star(spark, data_dir))


def profit_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per continent."""
    return reports.profit_by_continent(_star(spark, data_dir))


def margin_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per country with positive revenue."""
    return reports.margin_by_country(_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit per calendar month with sales, in time order."""
    return reports.monthly_trend(_star(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and mean line revenue per month of the year, years pooled."""
    return reports.seasonality(_star(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the previous month that has sales and the growth from it."""
    return reports.month_over_month(_star(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and line count per calendar quarter."""
    return reports.quarterly_revenue(_star(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return reports.year_over_year(_star(spark, data_dir))


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit per category and calendar month."""
    return reports.revenue_by_category_month(_star(spark, data_dir))


def category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, monthly revenue against the category's previous month with sales."""
    return reports.category_month_over_month(_star(spark, data_dir))


def profit_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and revenue per country and calendar month."""
    return reports.profit_by_country_month(_star(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue product names within each category, ranked 1..3."""
    return reports.top_products_by_category(_star(spark, data_dir))


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names with negative total profit, with loss-making and all line counts."""
    return reports.loss_making_products(_star(spark, data_dir))


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers making their first purchase in each month, and their spend in it."""
    return reports.new_customers_by_month(_star(spark, data_dir))


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's revenue in each category and its percentage of the category."""
    return reports.brand_share_by_category(_star(spark, data_dir))


def customer_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count per customer and product key."""
    return reports.customer_product_totals(_star(spark, data_dir))


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines and revenue per dimension key that is NULL, in one pass over the fact."""
    return reports.unmatched_fact_keys(_star(spark, data_dir))


def product_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names held by two or more product rows, with the categories and brands they span."""
    return reports.product_key_variants(_star(spark, data_dir))


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few fact lines, in no particular order, for a quick look."""
    return reports.fact_preview(_star(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least 1% of customers both bought, and how much more often than by chance."""
    return baskets.products_bought_together(_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month still buy in later months, and what they spend."""
    return reports.cohort_retention(_star(spark, data_dir))


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How volume, prices, costs, new and discontinued products changed each category's yearly profit."""
    return reports.profit_bridge(_star(spark, data_dir))


# Quality and lineage ----------------------------------------------------------


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean lines and, beside them, every dropped line as it was sent with the rules it fails; return the latter."""
    store = _store(spark, data_dir)
    store.replace("clean_sales", _star(spark, data_dir).clean_lines)
    return store.replace("quarantined_lines", clean.quarantined_lines(erp.read_sale_rows(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, removed, failing each rule, dropped, kept and kept with overflow, in one pass."""
    return audits.quality_report(_star(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines whose price or cost is far from the product's usual one, with the reasons."""
    return audits.suspect_prices(_star(spark, data_dir))


def rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per clean rule among dated lines with a quantity."""
    return audits.rule_failures(_star(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and duplicated primary keys of the four dimensions."""
    return audits.key_audit(_star(spark, data_dir))


def file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropped file: landing time, lines read, kept and dropped (header-only files give zeros)."""
    return audits.file_ingest_summary(_star(spark, data_dir), erp.read_drop_files(spark, data_dir))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of the ten CSV fields sent more than once, with copies, files and first landing."""
    return audits.duplicate_lines_report(erp.read_sale_rows(spark, data_dir), erp.read_drop_files(spark, data_dir))


def late_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: clean lines and revenue, and those that landed more than N days late."""
    return audits.late_sales_by_month(_star(spark, data_dir), erp.read_drop_files(spark, data_dir))


def name_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer and location texts that kept lines could not split, with lines and revenue."""
    return audits.name_parse_failures(_star(spark, data_dir))


# Customer features and propensity -------------------------------------------


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table; over lines, its four inputs come from one stored per-line-grain aggregate."""
    return propensity.customer_features(_star(spark, data_dir))


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer: repeat buyer who bought within the last 60 days of the data."""
    return propensity.customer_labels(_star(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 model inputs per customer, each divided by its sample standard deviation, not centred."""
    return propensity.scaled_features(_star(spark, data_dir))


def _propensity(spark: SparkSession, data_dir: str) -> propensity.PropensityWorkspace:
    return propensity.PropensityWorkspace(_star(spark, data_dir), _store(spark, data_dir))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the seeded 80/20 split of labelled customers; count customers per split and label."""
    return _propensity(spark, data_dir).split_balance()


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three classifiers, store the best pipeline, append the leaderboard and return this run's rows."""
    return _propensity(spark, data_dir).train()


def purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the stored best model and replace the score table; train first if no model was ever stored."""
    workspace = _propensity(spark, data_dir)
    if not workspace.store.has(propensity.BEST_MODEL):
        workspace.train()
    return workspace.score()


def scheduled_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers with the model that a run 60 days earlier trained and stored, without training again."""
    store = TableStore(spark, new_workspace(spark, "scheduled_scoring"))
    return propensity.scheduled_scoring(_star(spark, data_dir), erp.read_drop_files(spark, data_dir), store)


def customer_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table at every month's end with what each customer did next, stored for training and read back."""
    return _store(spark, data_dir).replace("customer_feature_history", propensity.feature_history(_star(spark, data_dir)))


def monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain every month on what was known by then and measure the model on the purchases that followed."""
    return propensity.monthly_retraining(customer_feature_history(spark, data_dir), _store(spark, data_dir))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether 15 model inputs predict later purchases better than 11."""
    return propensity.feature_set_comparison(_star(spark, data_dir), _store(spark, data_dir))


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest purchase probability, ties by key."""
    return propensity.top_prospects(purchase_scores(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, observed label rate and mean probability per probability band."""
    return propensity.score_deciles(purchase_scores(spark, data_dir))


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free labels: history to 60 days before the data ends, labelled by a later purchase."""
    return propensity.forward_labels(_star(spark, data_dir))


def forward_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free model: history to a cut-off predicts a purchase in the next 60 days."""
    return propensity.forward_propensity(spark, _star(spark, data_dir))


def customer_category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: categories bought, and the preferred category and brand by line count."""
    return propensity.customer_category_preferences(_star(spark, data_dir))


def customer_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: months with purchases and the least-squares slope of monthly line counts."""
    return propensity.customer_purchase_trend(_star(spark, data_dir))


def customer_weekday_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the preferred weekday and whether the customer buys at weekends."""
    return propensity.customer_weekday_preference(_star(spark, data_dir))


# Run replay -------------------------------------------------------------------


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the run log into a raw table and report what each completed run appended."""
    rows, files, runs = (erp.read_sale_rows(spark, data_dir), erp.read_drop_files(spark, data_dir), erp.read_refresh_runs(spark, data_dir))
    raw_path = f"{new_workspace(spark, 'ingest_restart')}/raw_sales"
    replay.replay_into_raw(rows, runs, files, raw_path)
    appended = spark.read.parquet(raw_path)
    return replay.run_commit_summary(runs, files, replay.lines_per_file(appended))


def monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sale month's revenue was restated by later completed runs."""
    files, runs = erp.read_drop_files(spark, data_dir), erp.read_refresh_runs(spark, data_dir)
    return replay.monthly_restatements(runs, files, _star(spark, data_dir).clean)


def customer_activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's activity row, with the run that wrote it and the totals before."""
    store = TableStore(spark, new_workspace(spark, "customer_activity"))
    files, runs = erp.read_drop_files(spark, data_dir), erp.read_refresh_runs(spark, data_dir)
    return replay.replay_activity(store, runs, files, _star(spark, data_dir).clean)


# Approximate reports ----------------------------------------------------------


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per calendar month, from mergeable HLL sketches."""
    return reports.approx_customers_by_month(_star(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of line revenue per category, from mergeable KLL sketches."""
    return reports.approx_ticket_quantiles(_star(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names holding at least ``min_share`` of all joined sale lines, with line counts."""
    return reports.approx_top_products(_star(spark, data_dir))
