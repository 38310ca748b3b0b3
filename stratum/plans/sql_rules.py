"""The typing rules and the default feed day written as DuckDB SQL, for the reference queries."""

# Text to date: exactly yyyy-MM-dd and a real calendar day.
SQL_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') " \
           "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
# Text to bigint: after trimming spaces, an optional minus and digits.
SQL_LONG = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
# Text to double: after trimming spaces, an optional minus, digits and optional decimals.
SQL_DOUBLE = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
# The default feed day: the first day delivered.
SQL_FIRST_DAY = "(SELECT min(feed_date) FROM order_feed)"


def typed_orders_sql(where: str = "TRUE") -> str:
    """Typed order lines (with lineage) as a SQL subquery."""
    return f"""SELECT feed_date, source_file, line_no, order_id, customer_id, product_id,
       {SQL_DATE.format(c='order_date')} AS order_date, {SQL_LONG.format(c='quantity')} AS quantity,
       {SQL_DOUBLE.format(c='amount')} AS amount, status
FROM order_feed WHERE {where}"""


def staged_customers_sql() -> str:
    return f"""SELECT customer_id, name, email, city, {SQL_DATE.format(c='signup_date')} AS signup_date,
       source_file, line_no
FROM customer_feed WHERE feed_date = {SQL_FIRST_DAY} AND customer_id IS NOT NULL"""


def staged_orders_sql() -> str:
    return f"""SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status
FROM ({typed_orders_sql(f'feed_date = {SQL_FIRST_DAY}')})"""
