"""Warehouse tables: declared schemas and text widths.

Widths are character limits of the warehouse columns; a longer value
(trailing blanks aside) is rejected, never silently cut.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Width limits of the staged transaction fields.
TRANSACTION_WIDTHS = {"trans_id": 50, "card_num": 20, "oper_type": 25, "oper_result": 50, "terminal": 25}
# Width limits of the terminal workbook fields.
TERMINAL_WIDTHS = {"terminal_id": 25, "terminal_type": 15, "terminal_city": 25, "terminal_address": 50}
# Width of a passport number in the blacklist fact.
PASSPORT_WIDTH = 11
# Width limits of the fraud report columns.
REPORT_WIDTHS = {"passport": 25, "fio": 75, "phone": 20, "event_type": 5}

# Width limits per raw table and raw column, for the width audit.
RAW_WIDTHS = {
    "card_transactions": {"trans_id": 50, "card_num": 20, "oper_type": 25, "oper_result": 50, "terminal": 25},
    "terminal_sheets": {"terminal_id": 25, "terminal_type": 15, "terminal_city": 25, "terminal_address": 50},
    "blacklist_sheets": {"passport_num": 11},
    "client_extracts": {"client_id": 50, "last_name": 50, "first_name": 50, "patronymic": 50,
                        "passport_num": 11, "phone": 20},
    "account_extracts": {"account": 50, "client": 25},
    "card_extracts": {"card_num": 20, "account": 30},
}

S, TS, D = T.StringType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_TRANSACTION_COLUMNS = ["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal"]

FACT_TRANSACTIONS = _schema(("trans_id", S), ("trans_date", TS), ("amt", T.DecimalType(8, 3)),
                            ("card_num", S), ("oper_type", S), ("oper_result", S), ("terminal", S))
FACT_BLACKLIST = _schema(("passport_num", S), ("entry_dt", D))
DIM_TERMINALS = _schema(("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
                        ("terminal_address", S), ("create_dt", TS), ("update_dt", TS))
DIM_CARDS = _schema(("card_num", S), ("account_num", S), ("create_dt", TS), ("update_dt", TS))
DIM_ACCOUNTS = _schema(("account_num", S), ("valid_to", D), ("client", S), ("create_dt", TS), ("update_dt", TS))
DIM_CLIENTS = _schema(("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
                      ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D), ("phone", S),
                      ("create_dt", TS), ("update_dt", TS))
REPORT = _schema(("event_dt", TS), ("passport", S), ("fio", S), ("phone", S), ("event_type", S),
                 ("report_dt", D))

# Event type codes of the two fraud rules.
PASSPORT_RULE = "1"
CONTRACT_RULE = "2"
CITIES_RULE = "3"
AMOUNTS_RULE = "4"
