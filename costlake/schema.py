"""Column names, types and keys of the billing data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 columns of a detailed cost export, in export order, with their types.
EXPORT_COLUMNS: list[tuple[str, str]] = [
    ("BillingAccountId", "string"),
    ("BillingAccountName", "string"),
    ("BillingPeriodStartDate", "date"),
    ("BillingPeriodEndDate", "date"),
    ("BillingProfileId", "string"),
    ("BillingProfileName", "string"),
    ("InvoiceSectionId", "string"),
    ("InvoiceSectionName", "string"),
    ("PartNumber", "string"),
    ("ProductName", "string"),
    ("MeterCategory", "string"),
    ("MeterSubCategory", "string"),
    ("MeterName", "string"),
    ("MeterId", "string"),
    ("MeterRegion", "string"),
    ("ResourceLocation", "string"),
    ("ResourceGroup", "string"),
    ("ResourceId", "string"),
    ("ResourceName", "string"),
    ("ServiceName", "string"),
    ("ServiceTier", "string"),
    ("SubscriptionId", "string"),
    ("SubscriptionName", "string"),
    ("CostCenter", "string"),
    ("UnitOfMeasure", "string"),
    ("Quantity", "double"),
    ("EffectivePrice", "double"),
    ("CostInBillingCurrency", "double"),
    ("BillingCurrencyCode", "string"),
    ("PricingModel", "string"),
    ("ChargeType", "string"),
    ("Frequency", "string"),
    ("PublisherType", "string"),
    ("PublisherName", "string"),
    ("ReservationId", "string"),
    ("ReservationName", "string"),
    ("Tags", "string"),
    ("Date", "date"),
    ("CostAllocationRuleName", "string"),
    ("benefitId", "string"),
    ("benefitName", "string"),
]
EXPORT_COLUMN_NAMES = [name for name, _ in EXPORT_COLUMNS]

# Lineage columns added on load, in table order after the export columns.
LINEAGE_COLUMNS: list[tuple[str, str]] = [
    ("_source_scope", "string"),
    ("_source_scope_name", "string"),
    ("_ingestion_timestamp", "timestamp"),
    ("_ingestion_date", "date"),
    ("_cost_date", "date"),
]

LINE_ITEM_COLUMNS = EXPORT_COLUMN_NAMES + [name for name, _ in LINEAGE_COLUMNS]

# A charge in the line-item table; NULLs compare equal.
LINE_ITEM_KEY = ["_cost_date", "ResourceId", "MeterId", "SubscriptionId", "_source_scope"]
# The same key on raw export rows.
EXPORT_ROW_KEY = ["Date", "ResourceId", "MeterId", "SubscriptionId", "source_scope"]
# Order that decides which export row of a key is the latest.
EXPORT_ROW_ORDER = ["exported_at", "export_id", "row_no"]

# The daily cost grain the billing API reports.
DAILY_COLUMNS = ["_source_scope", "_source_scope_name", "_cost_date", "Currency", "PreTaxCost",
                 "UsageDate", "_ingestion_timestamp", "_ingestion_date"]
DAILY_KEY = ["_source_scope", "_cost_date", "Currency"]

PARTITION_COLUMN = "_cost_date"

_TYPES = {"string": T.StringType(), "date": T.DateType(), "double": T.DoubleType(),
          "timestamp": T.TimestampType()}


def export_struct() -> T.StructType:
    """Spark schema of the 41 export columns."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in EXPORT_COLUMNS])
