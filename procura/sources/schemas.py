"""Declared schemas of the purchasing tables and flat extracts.

Nothing is ever inferred: identifiers stay text (leading zeros kept), money
and quantities are exact decimals, and flags are text ('' or 'X').
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = "decimal(13,3)"
PRICE = "decimal(11,2)"
AMOUNT = "decimal(13,2)"

# Typed tables: (column, type, default when the column is absent on load).
# A default of None means null.  Flags default to '' and a few SAP fields to
# their usual values: document category 'F' and GR-based invoice check 'X'.
TABLES: dict[str, list[tuple[str, str, object]]] = {
    "lfa1": [
        ("lifnr", "string", None), ("name1", "string", None), ("land1", "string", None),
        ("ort01", "string", None), ("stras", "string", None), ("telf1", "string", None),
        ("ktokk", "string", None), ("sperr", "string", ""), ("loevm", "string", ""),
        ("created_at", "timestamp_ntz", "now"),
    ],
    "mara": [
        ("matnr", "string", None), ("mtart", "string", None), ("matkl", "string", None),
        ("meins", "string", None), ("mbrsh", "string", None), ("bismt", "string", None),
        ("maktx", "string", None), ("erdat", "date", None),
    ],
    "eban": [
        ("banfn", "string", None), ("bnfpo", "string", None), ("matnr", "string", None),
        ("txz01", "string", None), ("menge", QTY, None), ("meins", "string", None),
        ("badat", "date", None), ("lfdat", "date", None), ("afnam", "string", None),
        ("werks", "string", None), ("ekgrp", "string", None), ("lifnr", "string", None),
        ("ebeln", "string", None), ("ebelp", "string", None), ("loekz", "string", ""),
    ],
    "ekko": [
        ("ebeln", "string", None), ("bukrs", "string", None), ("bstyp", "string", "F"),
        ("bsart", "string", None), ("lifnr", "string", None), ("ekorg", "string", None),
        ("ekgrp", "string", None), ("bedat", "date", None), ("kdatb", "date", None),
        ("kdate", "date", None), ("zterm", "string", None), ("inco1", "string", None),
        ("inco2", "string", None), ("waers", "string", None), ("wkurs", "decimal(9,5)", None),
        ("loekz", "string", ""), ("statu", "string", None),
        ("created_at", "timestamp_ntz", "now"),
    ],
    "ekpo": [
        ("ebeln", "string", None), ("ebelp", "string", None), ("matnr", "string", None),
        ("txz01", "string", None), ("werks", "string", None), ("lgort", "string", None),
        ("matkl", "string", None), ("menge", QTY, None), ("meins", "string", None),
        ("netpr", PRICE, None), ("peinh", "decimal(9,3)", None), ("netwr", AMOUNT, None),
        ("brtwr", AMOUNT, None), ("waers", "string", None), ("eindt", "date", None),
        ("infnr", "string", None), ("loekz", "string", ""), ("elikz", "string", ""),
        ("repos", "string", ""), ("webre", "string", "X"),
    ],
    "mseg": [
        ("mblnr", "string", None), ("mjahr", "smallint", None), ("zeile", "string", None),
        ("bwart", "string", None), ("matnr", "string", None), ("werks", "string", None),
        ("lgort", "string", None), ("ebeln", "string", None), ("ebelp", "string", None),
        ("lifnr", "string", None), ("menge", QTY, None), ("meins", "string", None),
        ("dmbtr", AMOUNT, None), ("waers", "string", None), ("budat", "date", None),
        ("charg", "string", None),
    ],
    "rbkp": [
        ("belnr", "string", None), ("gjahr", "smallint", None), ("bukrs", "string", None),
        ("bldat", "date", None), ("budat", "date", None), ("lifnr", "string", None),
        ("dmbtr", AMOUNT, None), ("wmwst", AMOUNT, None), ("waers", "string", None),
        ("zterm", "string", None), ("rbstat", "string", None), ("stblg", "string", None),
    ],
    "rseg": [
        ("belnr", "string", None), ("gjahr", "smallint", None), ("buzei", "string", None),
        ("ebeln", "string", None), ("ebelp", "string", None), ("matnr", "string", None),
        ("menge", QTY, None), ("meins", "string", None), ("dmbtr", AMOUNT, None),
        ("mwskz", "string", None),
    ],
    "mkpf": [
        ("mblnr", "string", None), ("mjahr", "smallint", None), ("bldat", "date", None),
        ("budat", "date", None), ("usnam", "string", None),
    ],
    "payment": [
        ("augbl", "string", None), ("auggj", "smallint", None), ("posnr", "string", None),
        ("augdt", "date", None), ("lifnr", "string", None), ("belnr", "string", None),
        ("gjahr", "smallint", None), ("dmbtr", AMOUNT, None), ("sknto", AMOUNT, None),
        ("waers", "string", None), ("zlsch", "string", None), ("xvoid", "string", ""),
    ],
    "payment_term": [
        ("zterm", "string", None), ("text1", "string", None), ("ztag1", "int", None),
        ("zprz1", "decimal(5,3)", None), ("ztag3", "int", None),
    ],
}

# Primary keys of the typed tables.
PRIMARY_KEYS: dict[str, list[str]] = {
    "lfa1": ["lifnr"],
    "mara": ["matnr"],
    "eban": ["banfn", "bnfpo"],
    "ekko": ["ebeln"],
    "ekpo": ["ebeln", "ebelp"],
    "mseg": ["mblnr", "mjahr", "zeile"],
    "rbkp": ["belnr", "gjahr"],
    "rseg": ["belnr", "gjahr", "buzei"],
}

# Foreign keys: (child table, child columns, parent table, parent columns).
FOREIGN_KEYS: list[tuple[str, list[str], str, list[str]]] = [
    ("ekko", ["lifnr"], "lfa1", ["lifnr"]),
    ("ekpo", ["ebeln"], "ekko", ["ebeln"]),
    ("ekpo", ["matnr"], "mara", ["matnr"]),
    ("mseg", ["ebeln", "ebelp"], "ekpo", ["ebeln", "ebelp"]),
    ("rbkp", ["lifnr"], "lfa1", ["lifnr"]),
    ("rseg", ["belnr", "gjahr"], "rbkp", ["belnr", "gjahr"]),
    ("rseg", ["ebeln", "ebelp"], "ekpo", ["ebeln", "ebelp"]),
]

# Flat extracts: upper-case text columns in file order with the staged type
# of each.  Every extract also carries REC_NO, its position in the export.
EXTRACTS: dict[str, list[tuple[str, str]]] = {
    "po_extract": [
        ("EBELN", "string"), ("BUKRS", "string"), ("BSART", "string"), ("LIFNR", "string"),
        ("VENDOR_NAME", "string"), ("EKORG", "string"), ("EKGRP", "string"), ("BEDAT", "date"),
        ("WERKS", "string"), ("MATNR", "string"), ("TXZ01", "string"), ("MATKL", "string"),
        ("MENGE", QTY), ("MEINS", "string"), ("NETPR", PRICE), ("NETWR", AMOUNT),
        ("EINDT", "date"), ("ELIKZ", "string"), ("REPOS", "string"), ("LOEKZ", "string"),
    ],
    "pr_extract": [
        ("BANFN", "string"), ("BNFPO", "string"), ("MATNR", "string"), ("TXZ01", "string"),
        ("MENGE", QTY), ("MEINS", "string"), ("BADAT", "date"), ("EBELN", "string"),
        ("WERKS", "string"), ("EKGRP", "string"), ("LIFNR", "string"), ("AFNAM", "string"),
    ],
    "gr_extract": [
        ("MBLNR", "string"), ("MJAHR", "smallint"), ("ZEILE", "string"), ("BWART", "string"),
        ("EBELN", "string"), ("MATNR", "string"), ("WERKS", "string"), ("LGORT", "string"),
        ("MENGE", QTY), ("MEINS", "string"), ("BUDAT", "date"), ("LIFNR", "string"),
        ("DMBTR", AMOUNT), ("WAERS", "string"), ("ON_TIME", "boolean"),
    ],
    "inv_extract": [
        ("BELNR", "string"), ("BUKRS", "string"), ("GJAHR", "smallint"), ("BLDAT", "date"),
        ("BUDAT", "date"), ("LIFNR", "string"), ("EBELN", "string"), ("MBLNR", "string"),
        ("MATNR", "string"), ("MENGE", QTY), ("DMBTR", AMOUNT), ("WAERS", "string"),
        ("RBSTAT", "string"), ("PRICE_VARIANCE_PCT", "decimal(7,2)"), ("IS_BLOCKED", "boolean"),
    ],
}


_SIMPLE = {
    "string": T.StringType(), "date": T.DateType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
    "smallint": T.ShortType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def data_type(kind: str) -> T.DataType:
    """The Spark type of a flat type name such as ``decimal(13,2)`` or ``date``."""
    kind = kind.strip().lower()
    if kind.startswith("decimal"):
        p, s = kind[kind.index("(") + 1:kind.index(")")].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE[kind]


def struct_of(ddl: str) -> T.StructType:
    """A StructType from ``"name type, name type"`` text, built without a Spark session."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            name, kind = ddl[start:i].strip().split(None, 1)
            fields.append(T.StructField(name, data_type(kind), True))
            start = i + 1
    return T.StructType(fields)


def extract_text_schema(name: str) -> T.StructType:
    """Schema of an extract as delivered: REC_NO plus every field as text."""
    fields = [T.StructField("REC_NO", T.LongType(), True)]
    fields += [T.StructField(c, T.StringType(), True) for c, _ in EXTRACTS[name]]
    return T.StructType(fields)


def staged_schema(name: str) -> T.StructType:
    """Schema of a staged extract: lower-case names and typed fields."""
    return struct_of(", ".join(["rec_no bigint"] + [f"{c.lower()} {t}" for c, t in EXTRACTS[name]]))


def table_schema(name: str) -> T.StructType:
    return struct_of(", ".join(f"{c} {t}" for c, t, _ in TABLES[name]))
