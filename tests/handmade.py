"""A small data lake of edge cases. All data is synthetic, including PII and corrupt records."""

import json
from decimal import Decimal
from random import Random

from tests.support import BUCKET, TinyLake, day, make_queue_message, sheet_row, workbook

UNAUTHORIZED_USER = "nobody"
CLINIC_BUCKET = "my-clinic_2-s3-raw-s3-b"

JSON_LINES = [
    '{"id":1,"visitor":5,"action":"view","amount":5.0,"ok":true,"coupon":null}',
    '{"id":1,"visitor":5,"action":"view","amount":5.0,"ok":true,"coupon":null}',
    ' { "id" : -0 , "visitor" : "5" , "action" : -0 , "amount" : " 12.50 " , "ok" : "FALSE" } ',
    '{"id":9223372036854775807,"visitor":"a\\"b\\u00e9\\n","action":"","amount":1E2,"tags":[]}',
    '{"id":9223372036854775808,"visitor":1.5,"amount":"1e2","ok":1,"ID":2,"a.b":null}',
    '{"id":-9223372036854775808,"device":{"os":7,"build":"1","serial":null},"amount_long":"x"}',
    '{"device":{"os":"}]","build":3,"deep":{"gone":null}},"tags":[{"k": null}, "]"],"a":{"b":0}}',
    '{"device":"os","tags":"t","coupon":"late","line_id":4,"":false,"reason":"a@b.example"}',
    '{"device":{},"amount":null,"\\u0069d":3}',
    "{}",
    '{"id":1,"id":2}',
    '{"id":1} trailing',
    '{"id":1}{"id":2}',
    "{'id':1}",
    '{"id":NaN}',
    '{"id":01}',
    '{"id":1',
    "[1,2]",
    "null",
    " ",
    "",
]

VISIT_XML = """<?xml version="1.0" encoding="{}"?><!DOCTYPE VisitRecord [<!ENTITY unit "\xb5g">]>
<VisitRecord id="007" text="t" xmlns:xsi="urn:x" xmlns:ext="urn:e"> a <id>1</id><!-- gone --> b
<ext:note/><sdtc:contact>a@b.example</sdtc:contact><observation code="1">
<value xsi:type="q" unit="&unit;"> 12.50 </value><value>2</value><takenOn>  </takenOn>
<observation><takenOn><![CDATA[<now>]]>&amp;</takenOn></observation></observation></VisitRecord>"""

BUDGET_WORKBOOK = workbook(
    sheet_row(1, "cost_center", "amount", "approved", "amount", None, 7),
    sheet_row(2, ' a|"b"\n', 1.5, True, 100, "no heading", ('s="1"', "<v>45292</v>")),
    sheet_row(
        4,
        12,
        "2.5",
        "True",
        None,
        ('s="2"', "<v>45292.50001</v>"),
        ('s="3"', "<v>2</v>"),
    ),
    sheet_row(5, None, ("", "<f>1+2</f><v>3.0</v>"), False, ('t="s"', "<v>0</v>")),
    sheet_row(6, ('t="e"', "<v>#N/A</v>"), *[None] * 6, ('s="1"', "")),
    strings=["<si><r><t>two </t></r><r><t>runs</t></r></si>"],
)

FILES = {
    "custody/fund-prices/dt=2024-02-15/a.csv": (
        '\ufeff\r\n\nPrice_Id,ticker,nav,remark\r\n1,AA,1.50," x,\r\n\n""y"""\r\n\r\n'
        '007, aa ,n/a,5" pipe\n2,AA\n3,,-1e2,"a"b\n"",,,\n'
    ),
    "custody/fund-prices/dt=2024-05-15/b.TXT": "volume|nav|ticker|extra\n10|2|AA|TRUE\n1.5||BB|",
    "custody/fund-prices/dt=2024-05-16/c.json": '{"ticker":5,"nav":"1","volume":3,"remark":[1, 2]}',
    "custody/fund-prices/x=1/dt=/dt=2/d.tsv": "1\ta;b\n2\t\n",
    "custody/fund-prices/dt=2024-03-01/cut.csv": 'a,b\n1,"never closed\n',
    "custody/fund-prices/dt=2024-03-01/latin.csv": b"a,b\n\xe9,1\n",
    "custody/fund-prices/dt=2024-03-01/blank.csv": "\n\r\n",
    "custody/fund-prices/2024-03-01/header.csv": "price_id;ticker;nav\n",
    "custody/fund-prices/top.csv": "a,A\n1,2\n",
    "custody/fund-prices/dt=2024-03-02/": "",
    "web/log-lines/k=a=b//100% a+b \xe9*~.json": "\r\n".join(JSON_LINES),
    "web/log-lines/v=1.2/ignored.json": "{}",
    "crm/log_lines/people.csv": "mail,phone\n"
    + "a@b.example,555-555-0100\n" * 4
    + "n/a,\n",
    "crm/blobs/_SUCCESS": "",
    "wards/visits/y=1/a.v1.xml": VISIT_XML.format("UTF-8"),
    "wards/visits/y=1/a.v1.XML": VISIT_XML.format("UTF-16").encode("utf-16"),
    "wards/visits/y=1/a.v1.json": '{"replaced":true}',
    "wards/visits-gen-raw/y=1/a.v1.xml": "<replaced/>",
    "wards/visits/xml": VISIT_XML.format("ISO-8859-1").encode("latin-1"),
    "wards/visits/other.xml": "<Other><observation/></Other>",
    "wards/visits/cut.xml": "<VisitRecord><observation>",
    "ledger/budget-lines/y=2024/m=01/a.xlsx": BUDGET_WORKBOOK,
    "ledger/budget-lines/b.xlsx": BUDGET_WORKBOOK,
    "ledger/budget-lines/blank.xlsx": workbook(),
    "ledger/budget-lines/cut.xlsx": BUDGET_WORKBOOK[:100],
    "ledger/budget-lines/old.xls": b"\xd0\xcf",
    "ledger/notes/read me.md": "# Notes\n",
    ".config/access-config.txt": "GRANT SELECT ON visits TO nurse",
    "a/b.c/old-cleanup.txt.new": "custody/fund-prices",
    "a-gen-raw/.config/cleanup.txt": "",
    "top.csv": "a\n1",
    "erp/shallow.csv": "a\n1",
}

POLICY = [
    "LIST GRANT ON fund_trades",
    "GRANT SELECT ON fund_trades ROWS note = 'moved TO custody' OR desk = 'east' TO desk_analyst",
    "\t grant  all on fund_trades rows units > 1 to desk_analyst \r",
    "GRANT SELECT ON fund_trades ROWS gross > TO desk_analyst",
    "GRANT SELECT ON fund_trades ROWS missing = 1 TO risk_auditor",
    "GRANT SELECT ON fund_trades ROWS fund_trades.desk = 'East' TO desk_analyst",
    *(
        f"GRANT SELECT ON {table} ROWS {column} RLIKE '[' TO {user}"
        for table, column in [("fund_trades", "ticker"), ("crm_accounts", "segment")]
        for user in ("desk_analyst", "risk_auditor", "partner_feed")
    ),
    "",
    "GRANT SELECT ON fund_trades COLUMNS ticker,traded_at , gross,,ticker Fee TO risk_auditor",
    "LIST GRANT ON fund_trades TO risk_auditor",
    "REVOKE SELECT ON fund_trades COLUMNS gross TO risk_auditor",
    "GRANT SELECT ON fund_trades ROWS side = 'BUY' TO risk_auditor",
    "GRANT INSERT ON fund_trades TO risk_auditor",
    "GRANT SELECT ON fund_trades TO partner_feed",
    "REVOKE SELECT ON fund_trades TO never_granted",
    "GRANT SELECT ON crm_accounts COLUMNS account_id, website, email TO support_agent",
    "GRANT SELECT ON crm_accounts ROWS true TO support_agent",
    "GRANT SELECT ON crm_accounts ROWS segment = 'retail' TO partner_feed",
    "GRANT SELECT ON crm_accounts COLUMNS country TO partner_feed",
    "GRANT SELECT ON crm_accounts ROWS country <> 'NA' TO desk_analyst",
    "GRANT SELECT ON fund_prices COLUMNS dt, ticker, typo TO ann",
    "GRANT SELECT ON log_lines COLUMNS id, typo TO ann",
    "GRANT SELECT ON fund_prices ROWS nav > 1 TO bob",
    "REVOKE SELECT ON fund_trades FROM partner_feed",
    "GRANT SELECT, INSERT ON fund_trades TO ann",
    "GRANT SELECT ON fund_trades COLUMNS , TO ann",
    "GRANT SELECT ON fund_trades ROWS TO ann",
    "GRANTED",
    "list grant on fund_trades",
]


def populate_lake(lake: TinyLake) -> None:
    _populate_object_store(lake)
    _populate_catalog(lake)
    _populate_wealth_tables(lake)
    _populate_models(lake)
    lake.add_lines(*JSON_LINES[:4])
    lake.add_lines(*JSON_LINES, dt="2024-03-01", landed_at=day(3))
    lake.add_policy(*POLICY, uploaded_at=day(2))
    lake.add_policy(
        *(f"{verb} SELECT ON gone TO ann" for verb in ["GRANT", "GRANT", "REVOKE"] * 2)
    )
    lake.add_policy(
        "REVOKE SELECT ON fund_trades TO partner_feed", "GRANT ALL ON gone TO ann"
    )
    lake.add_policy("GRANT SELECT ON fund_trades TO desk_analyst", bucket=CLINIC_BUCKET)
    lake.add_policy(
        "GRANT SELECT ON fund_trades TO desk_analyst", name="Access-Config.txt"
    )
    cleanup_prefixes = [
        " custody/fund-prices/dt=1 ",
        "custody/fund-prices",
        "/a",
        "a/",
        " ",
        "WEB/log-lines",
    ]
    lake.add_policy(*cleanup_prefixes, name="cleanup.txt")


def _populate_object_store(lake: TinyLake) -> None:
    lake.add_objects(FILES)
    lake.add_objects({"custody/fund-prices/late.csv": "nav\n1"}, modified_at=day(2))
    other_bucket_files = {
        key: FILES[key] for key in FILES if key.startswith(("wards", "crm", ".config"))
    }
    other_bucket_files["erp/log-lines/rival.csv"] = "a\n1"
    for bucket in (UNAUTHORIZED_USER, CLINIC_BUCKET):
        lake.add_objects(other_bucket_files, bucket=bucket)
    partly_invalid_body = json.loads(
        make_queue_message("", "gone/for/good.csv")["body"]
    )
    partly_invalid_body["Records"][:0] = [
        None,
        {"s3": {"bucket": {"name": BUCKET}, "object": {"key": 5}}},
    ]
    invalid_bodies = [
        '{"Records":[',
        "[]",
        '{"Records":{}}',
        '{"Records":[]}',
        "{} x",
        "",
        "null",
    ]
    lake.add(
        "queue_messages",
        *[make_queue_message("all", *FILES)] * 2,
        make_queue_message("again", "wards/visits/xml", sent_at=day(2)),
        *(
            make_queue_message(bucket, *other_bucket_files, bucket=bucket)
            for bucket in (UNAUTHORIZED_USER, CLINIC_BUCKET)
        ),
        *[dict(message_id="half", body=json.dumps(partly_invalid_body))] * 10,
        *(
            dict(message_id=f"bad{i}", body=body)
            for i, body in enumerate(invalid_bodies)
        ),
    )
    tenants = [
        ("wealth", "001"),
        ("wealth", "002"),
        ("my-clinic_2", None),
        ("Nobody", "3"),
        (None, "4"),
    ]
    lake.add(
        "tenant_registry",
        *(dict(acronym=name, id=account) for name, account in tenants),
    )
    settings = [("gluedb", "old"), ("gluedb", "hub"), ("GlueDB", "typo"), (None, None)]
    lake.add(
        "lake_settings", *(dict(code=code, acronym=value) for code, value in settings)
    )
    configs = {
        BUCKET: dict(
            replicate=True,
            glue_database="",
            repl_db_info=dict(db_name="d", db_schema="s"),
        ),
        CLINIC_BUCKET: dict(replicate=False, glue_database="dept"),
        UNAUTHORIZED_USER: dict(replicate="true", glue_database="ignored"),
    }
    lake.add(
        "bucket_configs",
        *(dict(bucket=b, body=json.dumps(c)) for b, c in configs.items()),
    )


def _populate_catalog(lake: TinyLake) -> None:
    def make_table(table_id, name, prefix, columns, partition_keys):
        data_columns = [
            dict(name=column, type=data_type) for column, data_type in columns
        ]
        storage = dict(
            location=f"s3://{BUCKET}/{prefix}", partition_keys=partition_keys
        )
        return dict(
            table_id=table_id, table_name=name, data_columns=data_columns, **storage
        )

    price_columns = [
        ("price_id", "bigint"),
        ("ticker", None),
        (None, "string"),
        ("nav", "double"),
    ]
    log_columns = [
        ("id", "bigint"),
        ("amount", "double"),
        ("device", "string"),
        ("tags", "array"),
    ]
    lake.add(
        "catalog_tables",
        make_table(
            1,
            "fund_prices",
            "custody/fund-prices/",
            [*price_columns, ("nav", "x")],
            ["dt", None, "dt"],
        ),
        make_table(
            2, "prices_again", "custody/fund-prices/", [("unused", "bigint")], []
        ),
        make_table(
            3, "log_lines", "web/log-lines/", [*log_columns, ("ok", "boolean")], []
        ),
        make_table(4, "gone", "web/log_lines/", [("a", "string")], ["dt"]),
        make_table(5, "unterminated", "crm/log_lines/peo", [], []),
    )
    partitions = [
        (1, "2024-02-15"),
        (1, "2024-02-15"),
        (1, "2024-03-02"),
        (4, "1"),
        (99, "1"),
    ]
    path_prefix = f"s3://{BUCKET}/custody/fund-prices/dt="
    lake.add(
        "catalog_partitions",
        *(
            dict(table_id=t, partition_values=[v], location=path_prefix + v)
            for t, v in partitions
        ),
    )
    labels = [
        (1, "ticker", "none"),
        (1, "ticker", "email"),
        (1, "ticker", None),
        (1, "typo", "email"),
        (2, "unused", "phone"),
        (4, "a", "person_name"),
    ]
    lake.add(
        "column_labels",
        *(dict(table_id=t, column_name=c, label=label) for t, c, label in labels),
    )


def _populate_models(lake: TinyLake) -> None:
    def make_table(name, kind, source, key, *other_columns, **options):
        columns = [
            dict(name=column, expression=column) for column in (key, *other_columns)
        ]
        return dict(
            name=name, kind=kind, source=source, columns=columns, key=[key], **options
        )

    as_of_ref = dict(table="versions", columns=["account_id"], at="traded_at")
    parent_ref = dict(table="firsts", columns=["parent_id"])
    account_columns = "account_id", "changed_at", "parent_id"
    valid_tables = [
        make_table(
            "deals", "fact", "fund_trades", "trade_id", "account_id", "traded_at"
        ),
        make_table(
            "firsts",
            "hub",
            "versions",
            *account_columns,
            references=[parent_ref],
            where="account_id > 2",
        ),
        make_table(
            "versions",
            "history",
            "crm_accounts",
            *account_columns,
            order=["changed_at"],
        ),
    ]
    valid_tables[0] |= dict(references=[as_of_ref], order=None)
    models = {
        "My model": valid_tables,
        "misfit": [
            valid_tables[0] | dict(references=[as_of_ref | dict(at="trade_id")]),
            *valid_tables[1:],
        ],
        "own source": [make_table("a", "hub", "a", "id")],
        "bad sql": [make_table("a", "hub", "fund_trades", "missing")],
    }
    lake.add(
        "model_descriptions",
        *(dict(model_name=name, body="{") for name in (*models, "cut")),
    )
    for name, tables in models.items():
        lake.add(
            "model_descriptions",
            dict(model_name=name, body=json.dumps(dict(tables=tables))),
        )


def _populate_wealth_tables(lake: TinyLake) -> None:
    """Sample each column from a few edge-case values, so keys and timestamps often collide."""
    rng = Random(1)
    timestamps = [
        day(1),
        day(2),
        day(3, 31),
        day(4),
        day(6, 30).replace(microsecond=7),
        day(7),
    ]
    amounts = [
        None,
        Decimal("0.00"),
        Decimal("1.10"),
        Decimal("2.20"),
        Decimal("-999999999999.99"),
    ]
    texts = [None, "", "a", "A", " a", "\uffff", "\U0001f600"]

    def generate_rows(count, id_column, column_values):
        rows = [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(count)
        ]
        rows_with_ids = [row | {id_column: row_id} for row_id, row in enumerate(rows)]
        return rows_with_ids + rows_with_ids[::7]

    trade_values = {
        "trade_id": [None, *range(120)],
        "revision": [1, 2],
        "account_id": [None, *range(12)],
        "ticker": [None, "", " ", "aa", " AA ", "BB", *"CDEFGHIJKLM"],
        "side": [None, "BUY", "BUY", " sell", "HOLD", ""],
        "units": [None, -1, 0, 1, 5, 2**31 - 1],
        "price": [None, 1.5, -2.0, float("nan"), float("inf")],
        "desk": [None, "east", "East"],
        "traded_at": [None, day(1).replace(year=2023), *timestamps],
        "settle_on": [
            None,
            "2024-04-01",
            "2024-4-1",
            "2024-02-30",
            " 2024-07-01",
            "2024-07-01T0",
        ],
        "note": [
            None,
            "",
            "NULL",
            'a|"b"\\',
            "\r",
            "a\r\nb\n",
            " # ",
            '"',
            "moved TO custody",
        ],
        "loaded_at": timestamps,
        **dict.fromkeys(["gross", "fee", "net"], amounts),
        **dict.fromkeys(
            ["fund_name", "fund_family", "family_country", "asset_class"], texts
        ),
    }
    account_values = {
        "account_id": [None, *range(10)],
        "parent_id": [None, *range(11)],
        "account_name": [None, ""],
        "segment": ["retail", "retail", None],
        "country": ["NA", "SE", "SE"],
        "email": [None, "a@b.example", "a@b.example\n"],
        "last_ip": ["192.0.2.1"],
        "is_deleted": [False] * 5 + [True],
        "changed_at": timestamps,
        "loaded_at": timestamps,
    }
    lake.add("fund_trades", *generate_rows(300, "record_id", trade_values))
    lake.add("crm_accounts", *generate_rows(70, "change_id", account_values))
