"""A tiny shop, made up for the tests, whose migration results were worked out by hand."""

from __future__ import annotations

import csv
import datetime as dt

from backstitch.tables import ADDRESS_COLUMNS

STAMP = dt.datetime(2025, 3, 1, 9, 0, 0)

FEED_LINES = [
    "Buyer ID;Street Number;City;Postal Code;Buyer Phone Number",
    "2;Calle 2;Rosario;2000;222",
    '1;"Av. 1; piso 3";CABA;NULL;999',
    "2;Calle 9;Salta;4400;229",
    "9;Calle 7;Lujan;6700;777",
    "3;Calle 3;;0500;333",
]

CUSTOMER_SCHEMA = (
    "entity_id long, firstname string, lastname string, phone_number string, "
    "default_billing long, default_shipping long"
)
CUSTOMERS = [
    (1, "Ana", "O'Neil", "111", 10, 10),
    (2, "Bruno", "Diaz", None, 20, 21),
    (3, "Carla", "Ruiz", "", None, None),
    (4, "Dario", "Paz", "444", 40, 40),
]
ADDRESS_OWNERS = [(10, 1), (20, 2), (21, 2), (30, 3), (40, 4), (41, 4)]

ADDRESS_SCHEMA = (
    "entity_id long, increment_id string, parent_id long, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, is_active int, city string, company string, country_id string, fax string, "
    "firstname string, lastname string, middlename string, postcode string, prefix string, region string, "
    "region_id int, street string, suffix string, telephone string, vat_id string, vat_is_valid int, "
    "vat_request_date string, vat_request_id string, vat_request_success int, delivery_instructions string"
)


def address_row(entity_id: int, parent_id: int) -> tuple:
    values = dict.fromkeys(ADDRESS_COLUMNS)
    values.update(
        entity_id=entity_id, parent_id=parent_id, created_at=STAMP, updated_at=STAMP, is_active=1,
        street=f"Old street {entity_id}", city="Old city", country_id="AR", telephone="000",
        firstname="Old", lastname="Name",
    )
    return tuple(values[c] for c in ADDRESS_COLUMNS)


def tables(spark):
    feed_rows = []
    for ordinal, rec in enumerate(csv.reader(FEED_LINES[1:], delimiter=";"), start=1):
        feed_rows.append((ordinal, *rec))
    feed = spark.createDataFrame(
        feed_rows, "source_ordinal long, buyer_id string, street string, city string, postcode string, buyer_phone string"
    )
    customers = spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)
    addresses = spark.createDataFrame([address_row(a, p) for a, p in ADDRESS_OWNERS], ADDRESS_SCHEMA)
    export = spark.createDataFrame(
        [(1, "1", "Ana", "O'Neil", "111"), (2, "2", "Bruno", "Diaz", "NULL"), (3, "3", "Carla", "Ruiz", "")],
        "export_row long, entity_id string, firstname string, lastname string, phone_number string",
    )
    return feed, export, customers, addresses
