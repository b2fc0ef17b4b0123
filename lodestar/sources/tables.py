"""The twelve operational source extracts and their declared schemas.

Every load reads its sources with these schemas instead of inferring them, so a
drifted extract fails loudly (see ``plans.quality.source_schema_check``) rather than
silently changing column types.  Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan of each extract.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schema of each source extract (column names and Spark SQL types).
SOURCE_SCHEMAS: dict[str, str] = {
    "work_shift": "ShiftID BIGINT, Name STRING, StartTime STRING, EndTime STRING, "
    "ModifiedDate TIMESTAMP_NTZ",
    "department": "DepartmentID BIGINT, Name STRING, GroupName STRING, ModifiedDate TIMESTAMP_NTZ",
    "sales_territory": "TerritoryID BIGINT, Name STRING, CountryRegionCode STRING, `Group` STRING, "
    "ModifiedDate TIMESTAMP_NTZ",
    "product_subcategory": "ProductSubcategoryID BIGINT, ProductCategoryID BIGINT, Name STRING, "
    "ModifiedDate TIMESTAMP_NTZ",
    "product": "ProductID BIGINT, Name STRING, ProductNumber STRING, Color STRING, "
    "ListPrice DECIMAL(19,4), ProductSubcategoryID BIGINT, SellStartDate TIMESTAMP_NTZ, "
    "SellEndDate TIMESTAMP_NTZ, ModifiedDate TIMESTAMP_NTZ",
    "person": "BusinessEntityID BIGINT, PersonType STRING, Title STRING, FirstName STRING, "
    "MiddleName STRING, LastName STRING, Suffix STRING, EmailPromotion INT, "
    "ModifiedDate TIMESTAMP_NTZ",
    "sales_customer": "CustomerID BIGINT, PersonID BIGINT, StoreID BIGINT, TerritoryID BIGINT, "
    "AccountNumber STRING, ModifiedDate TIMESTAMP_NTZ",
    "hr_employee": "BusinessEntityID BIGINT, JobTitle STRING, Gender STRING, HireDate TIMESTAMP_NTZ, "
    "ManagerID BIGINT, SalariedFlag BOOLEAN, CurrentFlag BOOLEAN, ModifiedDate TIMESTAMP_NTZ",
    "salesperson": "BusinessEntityID BIGINT, TerritoryID BIGINT, SalesQuota DECIMAL(19,4), "
    "Bonus DECIMAL(19,4), CommissionPct DECIMAL(10,4), ModifiedDate TIMESTAMP_NTZ",
    "department_history": "BusinessEntityID BIGINT, DepartmentID BIGINT, ShiftID BIGINT, "
    "StartDate TIMESTAMP_NTZ, EndDate TIMESTAMP_NTZ, ModifiedDate TIMESTAMP_NTZ",
    "order_header": "SalesOrderID BIGINT, RevisionNumber INT, OrderDate TIMESTAMP_NTZ, "
    "DueDate TIMESTAMP_NTZ, ShipDate TIMESTAMP_NTZ, Status INT, OnlineOrderFlag BOOLEAN, "
    "CustomerID BIGINT, SalesPersonID BIGINT, TerritoryID BIGINT, Comment STRING, "
    "ModifiedDate TIMESTAMP_NTZ",
    "order_detail": "SalesOrderID BIGINT, SalesOrderDetailID BIGINT, CarrierTrackingNumber STRING, "
    "OrderQty INT, ProductID BIGINT, SpecialOfferID BIGINT, UnitPrice DECIMAL(19,4), "
    "UnitPriceDiscount DECIMAL(19,4), LineTotal DECIMAL(38,6), ModifiedDate TIMESTAMP_NTZ",
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Tables that no star load needs: earlier versions of persons, for histories, and what one
# unit of a product costs when sold through a channel, per period.
FURTHER_SCHEMAS: dict[str, str] = {
    "person_archive": "BusinessEntityID BIGINT, FirstName STRING, MiddleName STRING, LastName STRING, "
    "ModifiedDate TIMESTAMP_NTZ",
    "product_cost": "ProductID BIGINT, OnlineOrderFlag BOOLEAN, StartDate TIMESTAMP_NTZ, EndDate TIMESTAMP_NTZ, "
    "UnitCost DECIMAL(19,4), ModifiedDate TIMESTAMP_NTZ",
}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract ``<folder>/<name>.parquet`` with its declared schema."""
    schemas = SOURCE_SCHEMAS | FURTHER_SCHEMAS
    if name not in schemas:
        raise KeyError(f"unknown source table {name!r}; known: {', '.join(schemas)}")
    return spark.read.schema(schemas[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SourceTables(Mapping[str, DataFrame]):
    """Lazily read source extracts of one folder, keyed by table name.

    A model asks only for the tables it needs, and each is read at most once per
    mapping, so building a plan never touches unrelated files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._frames: dict[str, DataFrame] = {}

    @property
    def folder(self) -> str:
        return self._folder

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self._spark, self._folder, name)
        return self._frames[name]

    def found_schema(self, name: str) -> StructType:
        """The columns that the files of an extract really hold."""
        return self._spark.read.parquet(f"{self._folder.rstrip('/')}/{name}.parquet").schema

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)


def read_sources(spark: SparkSession, folder: str) -> SourceTables:
    """All twelve extracts of ``folder`` as a lazy name → DataFrame mapping."""
    return SourceTables(spark, folder)
