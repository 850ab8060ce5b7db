"""Schemas of the input tables. All timestamps are in UTC."""

_OBJECTS_SCHEMA = """
    bucket string, object_key string, modified_at timestamp_ntz, size_bytes bigint,
    content binary"""

SCHEMAS = {
    # The object store: one row per bucket and key, with the full file content.
    "lake_objects": _OBJECTS_SCHEMA,
    # A second object store that holds almost exclusively Markdown files.
    "markdown_objects": _OBJECTS_SCHEMA,
    # One row per saved version of a data model.
    "model_descriptions": """
        description_id bigint, model_name string, saved_at timestamp_ntz, body string""",
    # Object notification messages, one row per delivery.
    "queue_messages": "message_id string, sent_at timestamp_ntz, body string",
    # One row per upload of a text file to a control folder.
    "control_files": """
        upload_id bigint, bucket string, object_key string, uploaded_at timestamp_ntz,
        body string""",
    "catalog_tables": """
        table_id bigint, database_name string, table_name string, location string,
        file_format string, data_columns array<struct<name: string, type: string>>,
        partition_keys array<string>, created_at timestamp_ntz""",
    "catalog_partitions": """
        partition_id bigint, table_id bigint, partition_values array<string>, location string,
        created_at timestamp_ntz""",
    # Classification labels that data stewards assign to catalog columns.
    "column_labels": """
        label_id bigint, table_id bigint, column_name string, label string,
        labelled_at timestamp_ntz""",
    "tenant_registry": "line_no bigint, acronym string, description string, id string",
    "lake_settings": "line_no bigint, code string, acronym string, description string",
    "bucket_configs": "bucket string, body string",
    # Raw trade records, including corrections and duplicates.
    "fund_trades": """
        record_id bigint, trade_id bigint, revision int, account_id bigint, ticker string,
        fund_name string, fund_family string, family_country string, asset_class string,
        side string, units int, price double, gross decimal(14,2), fee decimal(14,2),
        net decimal(14,2), desk string, traded_at timestamp_ntz, settle_on string, note string,
        legacy_code string, loaded_at timestamp_ntz""",
    # A change data capture (CDC) feed in which each row is a full image of an account.
    "crm_accounts": """
        change_id bigint, account_id bigint, parent_id bigint, account_name string,
        segment string, country string, email string, phone string, website string,
        last_ip string, is_deleted boolean, changed_at timestamp_ntz, loaded_at timestamp_ntz""",
    # Raw lines of a JSON Lines dataset partitioned by day.
    "portal_logs": """
        line_id bigint, object_key string, dt string, landed_at timestamp_ntz, line string""",
}
