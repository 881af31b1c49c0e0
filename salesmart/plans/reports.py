"""Join and aggregate reports over the star.

Reports that group by a dimension attribute sum the fact by the dimension key
first and join the much smaller result to the dimension (see
:mod:`salesmart.operators.joins`). The arithmetic is unchanged: a key repeated
in the dimension still counts its fact rows once per dimension row, and sums
stay null when every input is null.

Names are grouped as delivered, so namesakes merge, as in the original
reports. Several output names are kept from the original although they
mislead: ``totalsales`` in :func:`list_price_sales_by_product` is list-price
value, ``averagesales`` is a quantity and ``totalorders`` in
:func:`customers_above_spend` is money.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_calendar, join_on_key
from salesmart.operators.tasks import task_count
from salesmart.sources.star import Star

KEY = "salesorderdatekey"


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _known(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def list_price_sales_by_product(star: Star) -> DataFrame:
    """Quantity times list price summed per product name (list-price value of units sold)."""
    units = _known(star.fact, "productkey").groupBy("productkey").agg(F.sum("quantity").alias("q"))
    joined = join_on_key(units, star.product, "productkey", ["productname", "listprice"])
    value = F.col("q").cast("decimal(20,0)") * F.col("listprice")
    return joined.groupBy("productname").agg(F.sum(value).cast("decimal(38,2)").alias("totalsales"))


LIST_PRICE_SALES_BY_PRODUCT_SQL = """
SELECT p.productname, CAST(SUM(f.quantity * p.listprice) AS DECIMAL(38,2)) AS totalsales
FROM factsalesorder f JOIN dimproduct p ON f.productkey = p.productkey
GROUP BY p.productname
"""


def order_count_by_customer(star: Star) -> DataFrame:
    """Fact rows (order lines) per customer name; customers without sales are absent."""
    lines = _known(star.fact, "customerkey").groupBy("customerkey").agg(F.count(F.lit(1)).alias("n"))
    joined = join_on_key(lines, star.customer, "customerkey", ["firstname", "lastname"])
    return (joined.groupBy("firstname", "lastname")
            .agg(F.sum("n").cast("bigint").alias("totalorders")))


ORDER_COUNT_BY_CUSTOMER_SQL = """
SELECT c.firstname, c.lastname, COUNT(*) AS totalorders
FROM factsalesorder f JOIN dimcustomer c ON f.customerkey = c.customerkey
GROUP BY c.firstname, c.lastname
"""


def _sales_by_product_name(star: Star) -> DataFrame:
    per_key = _known(star.fact, "productkey").groupBy("productkey").agg(F.sum("salestotal").alias("s"))
    joined = join_on_key(per_key, star.product, "productkey", ["productname"])
    return joined.groupBy("productname").agg(F.sum("s").cast("decimal(28,2)").alias("totalsales"))


def top_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest summed sales; a null total ranks first.

    Ties are broken by name, so the result is deterministic. Spark plans the
    sort and limit together (TakeOrderedAndProject): no global sort.
    """
    return (_sales_by_product_name(star)
            .orderBy(F.col("totalsales").desc_nulls_first(), F.col("productname").asc_nulls_last())
            .limit(int(n)))


def top_products_sql(n: int = 5) -> str:
    return f"""
SELECT p.productname, CAST(SUM(f.salestotal) AS DECIMAL(28,2)) AS totalsales
FROM factsalesorder f JOIN dimproduct p ON f.productkey = p.productkey
GROUP BY p.productname
ORDER BY totalsales DESC NULLS FIRST, p.productname ASC NULLS LAST
LIMIT {int(n)}
"""


TOP_PRODUCTS_SQL = top_products_sql()


def avg_quantity_by_year(star: Star, by_order_date: bool = False) -> DataFrame:
    """Mean quantity per calendar year.

    By default the calendar is joined on the order *number*, as the original
    query does; only order numbers that happen to equal a date key match, so
    the result is usually empty. ``by_order_date=True`` joins the order date,
    which is what the report's title asks for and is the recommended form.
    """
    key = KEY if by_order_date else "salesorderkey"
    lines = join_calendar(star.fact.select(key, "quantity"), star.date, ["year"], key=key)
    return lines.groupBy("year").agg(F.avg("quantity").alias("averagesales"))


def avg_quantity_by_order_year(star: Star) -> DataFrame:
    """Mean quantity per calendar year of the order date."""
    return avg_quantity_by_year(star, by_order_date=True)


AVG_QUANTITY_BY_YEAR_SQL = """
SELECT d.year, AVG(f.quantity) AS averagesales
FROM factsalesorder f JOIN dimdate d ON f.salesorderkey = d.datekey
GROUP BY d.year
"""

AVG_QUANTITY_BY_ORDER_YEAR_SQL = f"""
SELECT d.year, AVG(f.quantity) AS averagesales
FROM factsalesorder f JOIN dimdate d ON f.{KEY} = d.datekey
GROUP BY d.year
"""


def customers_above_spend(star: Star, amount: Decimal | int | str = 1000) -> DataFrame:
    """Customer names whose summed sales amount is strictly above ``amount``."""
    per_key = _known(star.fact, "customerkey").groupBy("customerkey").agg(F.sum("salestotal").alias("s"))
    joined = join_on_key(per_key, star.customer, "customerkey", ["firstname", "lastname"])
    return (joined.groupBy("firstname", "lastname")
            .agg(F.sum("s").cast("decimal(28,2)").alias("totalorders"))
            .where(F.col("totalorders") > F.lit(Decimal(str(amount)))))


def customers_above_spend_sql(amount: Decimal | int | str = 1000) -> str:
    return f"""
SELECT c.firstname, c.lastname, CAST(SUM(f.salestotal) AS DECIMAL(28,2)) AS totalorders
FROM factsalesorder f JOIN dimcustomer c ON f.customerkey = c.customerkey
GROUP BY c.firstname, c.lastname
HAVING SUM(f.salestotal) > {Decimal(str(amount))}
"""


CUSTOMERS_ABOVE_SPEND_SQL = customers_above_spend_sql()


def sales_by_month(star: Star) -> DataFrame:
    """Total sales per calendar month and year of the order date."""
    lines = join_calendar(star.fact.select(KEY, "salestotal"), star.date, ["month", "year"])
    return (lines.groupBy("month", "year")
            .agg(F.sum("salestotal").alias("totalsales"))
            .select("totalsales", "month", "year"))


SALES_BY_MONTH_SQL = f"""
SELECT CAST(SUM(f.salestotal) AS DECIMAL(28,2)) AS totalsales, d.month, d.year
FROM factsalesorder f JOIN dimdate d ON f.{KEY} = d.datekey
GROUP BY d.month, d.year
"""


def unsold_products(star: Star, strict: bool = False) -> DataFrame:
    """Product names without a sale.

    The default reproduces the original outer-join test on the amount: a
    product row with no fact row appears once, and a sold product appears once
    per fact row whose amount is null. ``strict=True`` returns product rows
    whose key never occurs in the fact, whatever the amounts.
    """
    sold_keys = _known(star.fact, "productkey").select("productkey").distinct()
    never_sold = star.product.join(sold_keys, "productkey", "left_anti").select("productname")
    if strict:
        return never_sold
    null_lines = (_known(star.fact, "productkey").where(F.col("salestotal").isNull())
                  .select(F.col("productkey").alias("_k")))
    sold_without_amount = (star.product.join(null_lines, star.product["productkey"] == null_lines["_k"])
                           .select("productname"))
    return never_sold.unionAll(sold_without_amount)


def unsold_products_strict(star: Star) -> DataFrame:
    """Product names whose product key never occurs in the fact."""
    return unsold_products(star, strict=True)


UNSOLD_PRODUCTS_SQL = """
SELECT p.productname
FROM dimproduct p LEFT JOIN factsalesorder f ON p.productkey = f.productkey
WHERE f.salestotal IS NULL
"""

UNSOLD_PRODUCTS_STRICT_SQL = """
SELECT p.productname FROM dimproduct p
WHERE NOT EXISTS (SELECT 1 FROM factsalesorder f WHERE f.productkey = p.productkey)
"""


def order_count_by_weekday(star: Star) -> DataFrame:
    """Fact rows per day name of the order date, weekend included."""
    lines = join_calendar(star.fact.select(KEY), star.date, ["weekdayname"])
    return lines.groupBy("weekdayname").agg(F.count(F.lit(1)).alias("orders"))


ORDER_COUNT_BY_WEEKDAY_SQL = f"""
SELECT d.weekdayname, COUNT(*) AS orders
FROM factsalesorder f JOIN dimdate d ON f.{KEY} = d.datekey
GROUP BY d.weekdayname
"""


def top_category_by_orders(star: Star, n: int = 1) -> DataFrame:
    """The ``n`` categories present in the most distinct orders; ties by name, null last.

    The lines take their category first and are then dealt by order, so that each
    task finds the categories of its own orders; the count is exact.
    """
    lines = _known(star.fact, "productkey").select("productkey", "salesorderkey")
    categories = star.product.select("productkey", "category").distinct()
    joined = join_on_key(lines, categories, "productkey", ["category"]).select("salesorderkey", "category")
    return (joined.repartition(task_count(star.fact), "salesorderkey").distinct().groupBy("category")
            .agg(F.count("salesorderkey").alias("orders"))
            .orderBy(F.col("orders").desc(), F.col("category").asc_nulls_last())
            .limit(int(n)))


def top_category_by_orders_sql(n: int = 1) -> str:
    return f"""
SELECT p.category, COUNT(DISTINCT f.salesorderkey) AS orders
FROM factsalesorder f JOIN dimproduct p ON f.productkey = p.productkey
GROUP BY p.category
ORDER BY orders DESC, p.category ASC NULLS LAST
LIMIT {int(n)}
"""


TOP_CATEGORY_BY_ORDERS_SQL = top_category_by_orders_sql()


def customers_ordering_in_month(star: Star, month: str = "December") -> DataFrame:
    """Distinct customer names with a sale in the named month of any year."""
    days = star.date.where(F.col("monthname") == month)
    buyers = join_calendar(_known(star.fact, "customerkey").select(KEY, "customerkey"), days, [])
    buyers = buyers.select(F.col("customerkey").alias("_k")).distinct()
    return (star.customer.join(buyers, star.customer["customerkey"] == buyers["_k"], "left_semi")
            .select("firstname", "lastname").distinct())


def customers_ordering_in_month_sql(month: str = "December") -> str:
    return f"""
SELECT DISTINCT c.firstname, c.lastname FROM dimcustomer c
WHERE EXISTS (
    SELECT 1 FROM factsalesorder f JOIN dimdate d ON f.{KEY} = d.datekey
    WHERE f.customerkey = c.customerkey AND d.monthname = {_sql_text(month)})
"""


CUSTOMERS_ORDERING_IN_MONTH_SQL = customers_ordering_in_month_sql()
