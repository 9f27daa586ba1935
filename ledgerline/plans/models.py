"""Publishing the models: staging views, the stored mart, and the full refresh.

Staging models are published as catalog views: a view keeps only its SQL
text, so every read re-resolves the raw table and sees its current rows.
The mart is stored as a table (a Parquet copy swapped in once written), so
its rows stay put until the next build. :func:`full_refresh` chains the
manifest load, the model build and the declared checks into one run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality, sales
from ledgerline.operators.staging import STAGING_SOURCES, STAGING_VIEW_SQL
from ledgerline.plans.replication import catalog_reader, replicate_manifest
from ledgerline.sources.catalog import qualified
from ledgerline.sources.sinks import CatalogTarget

STAGING_MODELS = ["stg_orders", "stg_order_items", "stg_products"]
MART = "monthly_sales_summary"
LAYERS = ("all", "staging", "marts")


def publish_staging_view(spark: SparkSession, raw_namespace: str, namespace: str,
                         model: str) -> DataFrame:
    """Create or replace one staging model as a view over the raw table."""
    source = qualified(raw_namespace, STAGING_SOURCES[model])
    body = STAGING_VIEW_SQL[model].format(source=source)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, model)} AS {body}")
    return spark.table(qualified(namespace, model))


def build_mart(spark: SparkSession, namespace: str) -> DataFrame:
    """The mart over the staging views published in ``namespace``."""
    read = catalog_reader(spark, namespace)
    return sales.monthly_sales_summary(read("stg_order_items"), read("stg_orders"),
                                       read("stg_products"))


def build_models(spark: SparkSession, raw_namespace: str, models: CatalogTarget,
                 layer: str = "all") -> DataFrame:
    """Publish the staging views and/or the stored mart; report what was published.

    ``layer`` is ``staging``, ``marts`` or ``all``. Staging is published
    before the mart, and the mart reads the published views, so building
    ``marts`` alone uses the views already in ``models``. Output: one row
    per published model with ``(model, kind, row_count)``, the count being
    what the model returns now.
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    models.ensure()
    published: list[tuple[str, str]] = []
    if layer in ("all", "staging"):
        for model in STAGING_MODELS:
            publish_staging_view(spark, raw_namespace, models.namespace, model)
            published.append((model, "view"))
    if layer in ("all", "marts"):
        models.replace(build_mart(spark, models.namespace), MART)
        published.append((MART, "table"))
    return model_row_counts(spark, models, published)


def model_row_counts(spark: SparkSession, models: CatalogTarget,
                     published: list[tuple[str, str]]) -> DataFrame:
    """``(model, kind, row_count)`` for each published model, as one Spark job."""
    frames = [
        models.read(model).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(model).alias("model"), F.lit(kind).alias("kind"), "row_count")
        for model, kind in published
    ]
    if not frames:
        return spark.createDataFrame([], "model string, kind string, row_count bigint")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def published_models(models: CatalogTarget) -> dict[str, DataFrame]:
    """The published staging views and mart, by model name."""
    return {name: models.read(name) for name in STAGING_MODELS + [MART]}


def run_checks(models: CatalogTarget, layer: str = "all") -> DataFrame:
    """The declared checks over the published models; failures are reported, not raised."""
    return quality.check_suite(published_models(models), layer)


def full_refresh(spark: SparkSession, read: Callable[[str], DataFrame],
                 raw_copy: CatalogTarget, models: CatalogTarget) -> DataFrame:
    """Load the manifest tables, rebuild the models over the copies, run the checks.

    A load or build failure raises and stops the run (a load failure before
    any model is built); failing checks are only reported. Rerunning into
    the same namespaces replaces the copies and models with equal ones.
    The check report is stored with the models and returned from there, so
    it describes the models exactly as this run left them.
    """
    replicate_manifest(spark, read, raw_copy)
    build_models(spark, raw_copy.namespace, models)
    models.replace(run_checks(models), "check_results")
    return models.read("check_results")
