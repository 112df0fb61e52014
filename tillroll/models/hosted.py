"""Extractor and categorizer backed by any hosted model.

The caller supplies ``client_factory``, which runs once per task and returns a callable
``client(prompt, image=None)`` that returns the model's response text. The caller manages
credentials and the client library.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.operators.categorize import Categorizer
from tillroll.operators.images import Extractor
from tillroll.operators.model_calls import call_per_value
from tillroll.schemas import CATEGORIES, LINE_FIELDS, TAX_FIELDS, TICKET_FIELDS

ClientFactory = Callable[[], Callable[..., str | None]]

EXTRACTION_PROMPT = (
    "Transcribe this shop receipt as one JSON object and write nothing else. "
    f"Its keys are {', '.join(TICKET_FIELDS)}. "
    "Give the date as year-month-day, the time as HH:MM:SS and amounts as JSON numbers. "
    f"Each entry of items has {', '.join(name for name in LINE_FIELDS if name != 'category')}; "
    f"each entry of taxes has {', '.join(TAX_FIELDS)}. Use null for whatever is not printed."
)
CATEGORY_PROMPT = (
    f"Answer with exactly one of these labels: {', '.join(CATEGORIES)}. "
    "Which fits the supermarket product with this name? "
)


def hosted_extractor(
    client_factory: ClientFactory, threads: int = 1, prompt: str = EXTRACTION_PROMPT
) -> Extractor:
    """Create an extractor that calls a vision model once per image.

    Each task makes up to ``threads`` concurrent calls.
    """

    def make_extract_fn() -> Callable[[bytes], str | None]:
        client = client_factory()
        return lambda image: client(prompt, image)

    def extract(df: DataFrame) -> DataFrame:
        responses_df = df.withColumn(
            "_call", call_per_value(col("image"), make_extract_fn, str, threads)
        )
        outputs = {"reply": col("_call.result"), "failure": col("_call.failure")}
        return responses_df.withColumns(outputs).drop("image", "_call")

    return extract


def hosted_categorizer(
    client_factory: ClientFactory, threads: int = 1, prompt: str = CATEGORY_PROMPT
) -> Categorizer:
    """Create a categorizer that calls a language model once per product name.

    Each task makes up to ``threads`` concurrent calls.
    """

    def make_categorize_fn() -> Callable[[str], str | None]:
        client = client_factory()
        return lambda name: client(prompt + json.dumps(name, ensure_ascii=False))

    def categorize(df: DataFrame) -> DataFrame:
        # Repartition explicitly: Spark sizes partitions by bytes, but these small rows are slow
        # to process.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        response = call_per_value(col("product_name"), make_categorize_fn, str, threads)
        return df.repartition(parallelism, "product_name").withColumn(
            "reply", response["result"]
        )

    return categorize
