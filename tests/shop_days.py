"""Four feed days of a small shop, made up for the tests.

Customers move, products change category, orders come again with other values, dates or customers, or are dropped.
"""

import datetime as dt

from stratum.plans.retail import WAREHOUSE_SCHEMAS
from stratum.sources.store import Warehouse
from tables import csv_lines, write_tables

DAYS = [dt.date(2024, 3, 14 + i) for i in range(4)]
CUSTOMERS = ["""customer_id,name,email,city,signup_date
C1,Ann,a@example.com,Pune,2023-01-01
C2,Bo,b@example.com,Mumbai,2023-01-01
C3,Cy,NULL,Pune,2023-01-01""", """customer_id,name,email,city,signup_date
C1,Ann,a@example.com,Kolkata,2023-01-01
C4,Di,d@example.com,Surat,2023-01-01
C4,Di,d2@example.com,Surat,2023-01-01
C2,Bo,b@example.com,NULL,2023-01-01""", """customer_id,name,email,city,signup_date
C1,Ann,a@example.com,Kolkata,2023-01-01
C2,Bo,new@example.com,Mumbai,2023-01-01
C5,Ed,e@example.com,Pune,2023-01-01""", """customer_id,name,email,city,signup_date
C1,Ann,a@example.com,Pune,2023-01-01
C4,Di,d2@example.com,Pune,2023-01-01"""]
PRODUCTS = ["""product_id,product_name,category,price
P1,Lamp,Home,100.00
P2,Novel,Books,250.50""", """product_id,product_name,category,price
P3,Cable,Tools,99.00
P1,Lamp,Light,120.00""", """product_id,product_name,category,price
P2,Novel,Fiction,250.50""", """product_id,product_name,category,price
P1,Lamp,Home,130.00
P4,Ball,Toys,1.00"""]
ORDERS = ["""order_id,customer_id,product_id,order_date,quantity,amount,status
O1,C1,P1,2024-03-01,2,200.00,completed
O2,C2,P2,2024-02-01,4,1002.00,pending
O2,C2,P2,2024-02-01,4,1002.00,cancelled
O3,C3,P1,2024-03-02,1,100.00,cancelled
O9,C1,P1,2023-12-01,1,100.00,completed""", """order_id,customer_id,product_id,order_date,quantity,amount,status
O1,C1,P1,2024-03-01,2,200.00,cancelled
O2,C2,P2,2024-02-01,4,1002.00,completed
O4,C4,P3,2024-01-03,1,99.00,completed
O5,C1,P4,2024-03-03,1,1.00,completed""", """order_id,customer_id,product_id,order_date,quantity,amount,status
O1,C1,P2,2024-04-01,2,501.00,completed
O6,C5,P3,2024-03-04,1,99.00,completed
O4,C9,P3,2024-01-03,1,99.00,completed
NULL,C1,P1,2024-03-04,1,99.00,completed""", """order_id,customer_id,product_id,order_date,quantity,amount,status
O7,C1,P1,2024-03-05,1,130.00,completed
O8,C4,P4,2024-03-05,1,1.00,pending
O3,C4,P4,NULL,1,1.00,pending"""]


def write_feeds(spark, folder):
    """The tables of the four days; the warehouse starts empty."""
    return write_tables(spark, folder, {
        f"{name}_feed": [line for day, text in zip(DAYS, texts, strict=True) for line in csv_lines(day, f"{name}s", text)]
        for name, texts in [("customer", CUSTOMERS), ("product", PRODUCTS), ("order", ORDERS)]})


def open_shop(spark, root, folder):
    return Warehouse(spark, str(root), base_folder=folder, schemas=WAREHOUSE_SCHEMAS)
