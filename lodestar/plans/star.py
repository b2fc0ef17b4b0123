"""The sales star: six dimensions and the sales fact.

Each model is a pure function from source DataFrames (a mapping keyed by source table
name, see ``lodestar.sources.read_sources``) to one DataFrame, so the same model runs
over Parquet extracts, JDBC reads or streams.  The semantics are those of the
star's long-standing SQL definitions, kept exactly, including their quirks:

* ``clean(x)`` replaces every apostrophe with one space and keeps NULL;
* ``cat(...)`` concatenates with NULL counting as empty text and keeps separators, so a
  missing middle name leaves two adjacent spaces;
* source ids serve as keys; 0 means "unknown" where the definitions default a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import concat_text, id_label, null_default, replace_text
from lodestar.operators.columns import project
from lodestar.operators.joins import left_lookup

Sources = Mapping[str, DataFrame]

DIMENSIONS: tuple[str, ...] = (
    "dim_employee",
    "dim_customer",
    "dim_product",
    "dim_department",
    "dim_shift",
    "dim_territory",
)

FACT_COLUMNS: tuple[str, ...] = (
    "order_id",
    "product_id",
    "order_date",
    "customer_id",
    "employee_id",
    "total_value",
    "quantity",
    "department_id",
    "shift_id",
    "territory_id",
    "product_subcategory_id",
    "product_category_id",
)


def _clean(c) -> F.Column:
    return replace_text(c, "'", " ")


def _full_name(first: str, middle: str, last: str) -> F.Column:
    return concat_text(first, F.lit(" "), middle, F.lit(" "), _clean(last))


def _persons(src: Sources) -> DataFrame:
    return person_names(src["person"])


def person_names(people: DataFrame, *carry: str) -> DataFrame:
    """Ids and names of persons under names of their own, ready to join."""
    return people.select(
        F.col("BusinessEntityID").alias("p_id"),
        F.col("FirstName").alias("p_first"),
        F.col("MiddleName").alias("p_middle"),
        F.col("LastName").alias("p_last"),
        *carry,
    )


def dim_customer(src: Sources) -> DataFrame:
    """One row per customer, with the person's cleaned names and an 'id - name' label.

    Unknown text defaults to '' and an unknown person id to 0; a dangling person id
    is kept as is, and its label becomes ``' -   '``.
    """
    return customer_rows(src, _persons(src))


def customer_rows(src: Sources, persons: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The customer dimension's columns with the given rows of persons (``person_names``),
    of which a person may have several.  ``carry`` names columns of theirs to pass on."""
    customers = src["sales_customer"].select("CustomerID", "PersonID")
    joined = left_lookup(customers, persons, "PersonID", "p_id")
    return joined.select(
        F.col("CustomerID").alias("customer_id"),
        null_default("PersonID", 0).cast("bigint").alias("person_id"),
        *_customer_names(),
        *carry,
    )


def _customer_names() -> list[F.Column]:
    full = _full_name("p_first", "p_middle", "p_last")
    return [
        null_default("p_first", "").alias("firstname"),
        null_default("p_middle", "").alias("middlename"),
        null_default(_clean("p_last"), "").alias("lastname"),
        full.alias("full_name"),
        id_label("p_id", full).alias("person_description"),
    ]


def without_names(customers: DataFrame) -> DataFrame:
    """Rows of the customer dimension, or of its history, as if their persons didn't exist."""
    nobody = {"p_id": F.lit(None).cast("bigint")} | {c: F.lit(None).cast("string") for c in ("p_first", "p_middle", "p_last")}
    names = [c for c in customers.columns if c in ("firstname", "middlename", "lastname", "full_name", "person_description")]
    kept = customers.drop(*names).withColumns(nobody)
    return kept.select(*kept.drop(*nobody).columns, *_customer_names()).select(*customers.columns)


def dim_employee(src: Sources) -> DataFrame:
    """One row per employee row, with the person's cleaned names.

    Unlike the customer dimension the key is the person's id, so it is NULL for an
    employee without a person row, and first and last names keep their NULLs.
    """
    employees = src["hr_employee"].select(F.col("BusinessEntityID").alias("e_id"))
    joined = left_lookup(employees, _persons(src), "e_id", "p_id")
    full = _full_name("p_first", "p_middle", "p_last")
    return joined.select(
        F.col("p_id").alias("employee_id"),
        F.col("p_first").alias("firstname"),
        null_default("p_middle", "").alias("middlename"),
        _clean("p_last").alias("lastname"),
        full.alias("full_name"),
        id_label("p_id", full).alias("person_description"),
    )


def dim_product(src: Sources) -> DataFrame:
    """Product names with apostrophes replaced by spaces; missing colours become ''."""
    return src["product"].select(
        F.col("ProductID").alias("product_id"),
        _clean("Name").alias("product"),
        null_default("Color", "").alias("color"),
    )


def dim_department(src: Sources) -> DataFrame:
    """Departments with an ``'<id> - <name>'`` description."""
    return src["department"].select(
        F.col("DepartmentID").alias("department_id"),
        F.col("Name").alias("department"),
        F.col("GroupName").alias("group_name"),
        id_label("DepartmentID", "Name").alias("department_description"),
    )


def dim_shift(src: Sources) -> DataFrame:
    """Shifts, with start and end times of day passed through as ``HH:mm:ss`` text."""
    return project(
        src["work_shift"],
        {"ShiftID": "shift_id", "Name": "shift", "StartTime": "start_shift", "EndTime": "end_shift"},
    )


def dim_territory(src: Sources) -> DataFrame:
    """Territories with their country code and continent (the ``Group`` column)."""
    return project(
        src["sales_territory"],
        {"TerritoryID": "territory_id", "Name": "territory", "CountryRegionCode": "country", "Group": "continent"},
    )


DIMENSION_MODELS = {
    "dim_employee": dim_employee,
    "dim_customer": dim_customer,
    "dim_product": dim_product,
    "dim_department": dim_department,
    "dim_shift": dim_shift,
    "dim_territory": dim_territory,
}


def staff_history(src: Sources) -> DataFrame:
    """History rows reachable from each salesperson: salesperson → employee → history.

    Left joins throughout, so a salesperson without an employee row or without
    history keeps one row with NULL department and shift.  The chain runs over the
    three staff tables only, before it meets the orders.
    """
    sp = src["salesperson"].select(F.col("BusinessEntityID").alias("sp_id"))
    emp = src["hr_employee"].select(F.col("BusinessEntityID").alias("emp_id"))
    hist = src["department_history"].select(
        F.col("BusinessEntityID").alias("hist_emp"),
        F.col("DepartmentID").alias("hist_department"),
        F.col("ShiftID").alias("hist_shift"),
        F.col("StartDate").alias("hist_start"),
        F.col("EndDate").alias("hist_end"),
    )
    return left_lookup(left_lookup(sp, emp, "sp_id", "emp_id"), hist, "emp_id", "hist_emp")


def product_keys(src: Sources) -> DataFrame:
    """Product id with its subcategory and category: product → subcategory."""
    prod = src["product"].select(
        F.col("ProductID").alias("prod_id"), F.col("ProductSubcategoryID").alias("prod_subcategory")
    )
    sub = src["product_subcategory"].select(
        F.col("ProductSubcategoryID").alias("sub_id"), F.col("ProductCategoryID").alias("sub_category")
    )
    return left_lookup(prod, sub, "prod_subcategory", "sub_id")


def _headers(src: Sources) -> DataFrame:
    return src["order_header"].select(
        F.col("SalesOrderID").alias("h_order"),
        F.col("OrderDate").alias("h_date"),
        F.col("CustomerID").alias("h_customer"),
        F.col("SalesPersonID").alias("h_salesperson"),
        F.col("TerritoryID").alias("h_territory"),
    )


def _order_staff(src: Sources) -> DataFrame:
    """Order headers, one row for each history row that their salesperson reaches."""
    return left_lookup(_headers(src), staff_history(src), "h_salesperson", "sp_id")


def _facts(src: Sources, lines: DataFrame, headers: DataFrame, from_line: Sequence[str] = (), from_header: Sequence[str] = ()) -> DataFrame:
    """The fact's columns for lines and the rows of ``headers`` (as ``_order_staff`` has
    them) that they reach, with further columns of either side."""
    detail = lines.select(
        F.col("SalesOrderID").alias("d_order"),
        F.col("ProductID").alias("d_product"),
        F.col("LineTotal").alias("d_total"),
        F.col("OrderQty").alias("d_qty"),
        *from_line,
    )
    joined = left_lookup(detail, headers, "d_order", "h_order", broadcast=False, null_keys=False)
    return _fact_columns(src, joined, [*from_line, *from_header])


def _fact_columns(src: Sources, joined: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The fact's columns for lines that have met their headers and staff."""
    joined = left_lookup(joined, product_keys(src), "d_product", "prod_id")
    return joined.select(
        F.col("d_order").alias("order_id"),
        F.col("d_product").alias("product_id"),
        F.col("h_date").alias("order_date"),
        F.col("h_customer").alias("customer_id"),
        null_default("h_salesperson", 0).cast("bigint").alias("employee_id"),
        F.col("d_total").cast("decimal(38,6)").alias("total_value"),
        F.col("d_qty").alias("quantity"),
        null_default("hist_department", 0).cast("bigint").alias("department_id"),
        null_default("hist_shift", 0).cast("bigint").alias("shift_id"),
        F.col("h_territory").alias("territory_id"),
        F.col("prod_subcategory").alias("product_subcategory_id"),
        F.col("sub_category").alias("product_category_id"),
        *carry,
    )


def fact_with_order_columns(src: Sources, extend: Callable[[DataFrame], DataFrame], columns: Sequence[str]) -> DataFrame:
    """The sales fact with further columns of its orders.

    ``extend`` adds ``columns`` to the headers, whose order, date, customer, salesperson and
    territory it finds under the names of ``_headers``.  It sees far fewer rows than the fact has.
    """
    headers = left_lookup(extend(_headers(src)), staff_history(src), "h_salesperson", "sp_id")
    return _facts(src, src["order_detail"], headers, from_header=columns)


def fact_of_matched_lines(src: Sources, matched: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The sales fact for lines that already hold their header's columns.

    ``matched`` has the lines' SalesOrderID, ProductID, LineTotal and OrderQty and the
    headers' OrderDate, CustomerID, SalesPersonID and TerritoryID (NULL without a header).
    """
    names = {
        "SalesOrderID": "d_order", "ProductID": "d_product", "LineTotal": "d_total", "OrderQty": "d_qty",
        "OrderDate": "h_date", "CustomerID": "h_customer", "SalesPersonID": "h_salesperson", "TerritoryID": "h_territory",
    }
    rows = matched.select(*[F.col(c).alias(n) for c, n in names.items()], *carry)
    return _fact_columns(src, left_lookup(rows, staff_history(src), "h_salesperson", "sp_id"), carry)


def fact_sales_from_lines(src: Sources, lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The sales fact for the given order lines (``order_detail`` rows).

    Each line is left-joined to its header, the salesperson, the employee, every
    department history row of that employee (with no date condition), the product
    and its subcategory.  The fact's grain is therefore order line x reached history
    row: a salesperson with two history rows counts each of their lines twice.  This
    is how the star has always defined the fact, and it is kept on purpose; see
    ``fact_sales_dated_department`` for one row per line.  Columns named in
    ``carry`` are passed through from the line to each of its fact rows.

    Plan: the salesperson chain runs on the small staff tables and is attached to
    the headers first (fan-out at header level); the lines then meet the headers in
    one shuffle join on the order id, and the bounded product lookup is broadcast.
    """
    return _facts(src, lines, _order_staff(src), from_line=carry)


def fact_sales(src: Sources) -> DataFrame:
    """The sales fact over every ``order_detail`` row as delivered (copies included)."""
    return fact_sales_from_lines(src, src["order_detail"])


def fact_sales_dated_department(src: Sources) -> DataFrame:
    """The sales fact at exactly one row per order line.

    Department and shift come from the salesperson's history row in force on the
    order date (start <= order date < end + 1 day, open end allowed).  When several
    qualify the latest start wins, then the smallest department, then shift; none
    gives 0.  The choice depends only on the order, so it is made once per header
    (one window over the header's candidate history rows, on the small side of the
    plan) before the lines join their header.
    """
    headers = _order_staff(src)
    in_force = (
        F.col("hist_start").isNotNull()
        & F.col("h_date").isNotNull()
        & (F.col("hist_start") <= F.col("h_date"))
        & (F.col("hist_end").isNull() | (F.col("h_date") < F.col("hist_end") + F.expr("INTERVAL 1 DAY")))
    )
    headers = headers.withColumn("_in_force", in_force)
    # Per header: the winning history row among those in force; headers with none
    # keep department/shift NULL (later 0).
    w = Window.partitionBy("h_order").orderBy(
        F.col("_in_force").desc(),
        F.col("hist_start").desc(),
        F.col("hist_department").asc(),
        F.col("hist_shift").asc(),
    )
    best = (
        headers.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .withColumn("hist_department", F.when(F.col("_in_force"), F.col("hist_department")))
        .withColumn("hist_shift", F.when(F.col("_in_force"), F.col("hist_shift")))
        .drop("_rank", "_in_force", "hist_start", "hist_end", "sp_id", "emp_id", "hist_emp")
    )
    return _facts(src, src["order_detail"], best)


def sales_wide(src: Sources) -> DataFrame:
    """Each fact row with the descriptive attributes of its dimensions.

    Unknown keys (0 or NULL), and keys without a dimension row, give NULL attributes.
    All but the product's are attached to the headers, by the keys before they default
    to 0: there are far fewer headers than lines, lines are shuffled once, and the many
    orders without a salesperson don't meet in one task.
    """
    headers = _order_staff(src)
    attributes = (
        (dim_customer(src), "h_customer", "customer_id", {"full_name": "customer_name"}),
        (dim_employee(src).where(F.col("employee_id").isNotNull()), "h_salesperson", "employee_id", {"full_name": "employee_name"}),
        (dim_department(src), "hist_department", "department_id", {"department": "department"}),
        (dim_shift(src), "hist_shift", "shift_id", {"shift": "shift"}),
        (dim_territory(src), "h_territory", "territory_id", {c: c for c in ("territory", "country", "continent")}),
    )
    for dim, header_key, key, names in attributes:
        named = dim.select(F.col(key).alias("a_key"), *[F.col(c).alias(n) for c, n in names.items()])
        headers = left_lookup(headers, named, header_key, "a_key").drop("a_key")
    from_header = [name for *_, names in attributes for name in names.values()]
    facts = _facts(src, src["order_detail"], headers, from_header=from_header)
    products = dim_product(src).select(F.col("product_id").alias("p_key"), "product", "color")
    return left_lookup(facts, products, "product_id", "p_key").select(
        *FACT_COLUMNS, "customer_name", "employee_name", "product", "color", *from_header[2:]
    )
