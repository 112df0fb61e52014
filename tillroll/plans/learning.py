"""Model training and inference plans. Data from ``HOLDOUT_FROM`` onward is held out for testing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.folders import make_unique_name, make_work_folder
from tillroll.models import forecast, product_classifier, recommendations, segments
from tillroll.operators.categorize import categorize
from tillroll.operators.tickets import explode_lines
from tillroll.scaling.concurrency import concurrently
from tillroll.scaling.reuse import materialize
from tillroll.sources.plain import store
from tillroll.sources.tables import DataFolder

HISTORY_FROM = date(2023, 1, 1)
HOLDOUT_FROM = date(2025, 1, 1)


def learned_product_categorizer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = HOLDOUT_FROM,
) -> DataFrame:
    """Categorize all known product names with a classifier trained on reviews before ``cutoff``.

    Writes the model, its ``predictions``, and its ``accuracy`` on names reviewed only in the
    holdout period.
    """
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or make_work_folder(spark, "classifier")
    labels = data.read("product_labels")
    model_path = f"{out_dir}/{make_unique_name('model')}"
    product_classifier.train(labels, cutoff, model_path)

    sold_products = explode_lines(data.read("silver_tickets"), "name").select(
        "product_name"
    )
    product_names = (
        sold_products.union(labels.select("product_name")).dropna().distinct()
    )
    predicted = categorize(
        product_names, product_classifier.learned_categorizer(model_path)
    )
    splits = product_classifier.split_reviews(labels, cutoff)
    with_labels = predicted.join(splits, "product_name", "left").fillna(
        {"split": "unlabelled"}
    )
    predictions = store(with_labels, f"{out_dir}/predictions")
    store(product_classifier.accuracy_report(predictions), f"{out_dir}/accuracy")
    return predictions.select("product_name", "split", "category", "confidence")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = HOLDOUT_FROM,
) -> DataFrame:
    """Recommend the top five products that each user has not yet purchased.

    Writes the ``model`` and a ``hits`` report comparing it with a popularity baseline on holdout
    purchases.
    """
    data, out_dir = DataFolder(spark, data_dir), out_dir or make_work_folder(
        spark, "recommendations"
    )
    uploads = data.read("receipt_uploads")
    log = data.read("extractor_replies")
    training, holdout = recommendations.split_purchases(uploads, log, cutoff)
    model = recommendations.train(training, f"{out_dir}/model")
    suggestions, baseline = concurrently(
        spark,
        lambda: store(
            recommendations.suggest(model, training), f"{out_dir}/suggestions"
        ),
        lambda: materialize(recommendations.suggest_most_popular(model, training)),
    )
    hits = recommendations.hit_report(holdout, tastes=suggestions, most_bought=baseline)
    store(hits, f"{out_dir}/hits")
    return suggestions


def basket_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each message to one of six basket segments and write the segment profiles."""
    messages = DataFolder(spark, data_dir).read("ticket_messages")
    assignments, profiles = segments.segment_tickets(
        materialize(segments.category_mixes(messages))
    )
    store(profiles, out_dir or make_work_folder(spark, "segments"))
    return assignments


def category_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_from: date = HISTORY_FROM,
    cutoff: date = HOLDOUT_FROM,
) -> DataFrame:
    """Forecast daily spend per category for the 28 days starting at ``cutoff``.

    Writes the fitted trend and weekday levels.
    """
    silver = DataFolder(spark, data_dir).read("silver_tickets")
    trends = forecast.fit_spend_trends(silver, history_from, cutoff - timedelta(days=1))
    return forecast.forecast_spend(
        store(trends, out_dir or make_work_folder(spark, "trends")), cutoff
    )
