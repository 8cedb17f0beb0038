"""The declared schema of every input table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of ``schemas`` into one schema."""
    return StructType([field for schema in schemas for field in schema])


# The ten columns shared by all loads and exports.
OFFER_SCHEMA = columns(
    store=STRING,
    product=STRING,
    price=DOUBLE,
    price_no_discount=DOUBLE,
    price_currency=STRING,
    installments=BIGINT,
    installment_payment=DOUBLE,
    installment_currency=STRING,
    url=STRING,
    timestamp=TIMESTAMP,
)

_REPLACEMENTS_TYPE = ArrayType(columns(find=STRING, put=STRING))

TABLE_SCHEMAS = {
    "offer_history": OFFER_SCHEMA,
    "page_captures": columns(
        capture_id=BIGINT,
        run_id=BIGINT,
        site_id=BIGINT,
        module=STRING,
        store=STRING,
        kind=STRING,
        page_no=INT,
        url=STRING,
        attempt=INT,
        status=INT,
        fetched_at=TIMESTAMP,
        stored_at=TIMESTAMP,
        html=STRING,
    ),
    "site_catalog": columns(
        site_id=BIGINT,
        module=STRING,
        store=STRING,
        category=STRING,
        url_template=STRING,
        args=ArrayType(STRING),
        paging=STRING,
        first_page=INT,
        last_page=INT,
        page_list=ArrayType(INT),
        on_error=STRING,
        link_prefix=STRING,
    ),
    "raw_cards": columns(
        card_id=BIGINT,
        run_id=BIGINT,
        site_id=BIGINT,
        module=STRING,
        store=STRING,
        page_no=INT,
        pos=INT,
        name_raw=STRING,
        href_raw=STRING,
        price_raw=STRING,
        list_raw=STRING,
        currency_raw=STRING,
        captured_text=STRING,
    ),
    "job_attempts": columns(
        attempt_id=BIGINT,
        run_id=BIGINT,
        module=STRING,
        store=STRING,
        attempt=INT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        error_text=STRING,
    ),
    "export_files": columns(
        file_id=BIGINT, file_name=STRING, written_at=TIMESTAMP, csv_text=STRING
    ),
    "product_labels": columns(label_id=BIGINT, product=STRING, product_type=STRING),
    "match_labels": columns(
        pair_id=BIGINT, product_a=STRING, product_b=STRING, same_article=BOOLEAN
    ),
    "cleaning_rules": columns(
        module=STRING,
        name_steps=_REPLACEMENTS_TYPE,
        price_steps=_REPLACEMENTS_TYPE,
        currency_marks=_REPLACEMENTS_TYPE,
        default_currency=STRING,
    ),
    "crawl_runs": columns(run_id=BIGINT, started_at=TIMESTAMP, started_by=STRING),
    "store_labels": columns(style_label=STRING, store_name=STRING),
    "fx_rates": columns(rate_date=DATE, pesos_per_dollar=DOUBLE),
    "marketplace_pages": columns(
        capture_id=BIGINT,
        run_id=BIGINT,
        search_id=BIGINT,
        page_no=INT,
        url=STRING,
        status=INT,
        fetched_at=TIMESTAMP,
        html=STRING,
    ),
    "marketplace_sellers": columns(line_id=BIGINT, seller=STRING, store=STRING),
    "pages": columns(page_id=BIGINT, url=STRING, html=STRING),
}
