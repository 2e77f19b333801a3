"""The site catalog used by both feeds."""

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas

# The default catalog: thirty large cities, each with its latitude and longitude in degrees.
MAJOR_CITIES = (
    ("Tokyo", 35.6895, 139.6917),
    ("Delhi", 28.6139, 77.2090),
    ("Shanghai", 31.2304, 121.4737),
    ("Sao Paulo", -23.5505, -46.6333),
    ("Mexico City", 19.4326, -99.1332),
    ("Cairo", 30.0444, 31.2357),
    ("Mumbai", 19.0760, 72.8777),
    ("Beijing", 39.9042, 116.4074),
    ("Dhaka", 23.8103, 90.4125),
    ("Osaka", 34.6937, 135.5023),
    ("New York", 40.7128, -74.0060),
    ("Karachi", 24.8607, 67.0011),
    ("Buenos Aires", -34.6037, -58.3816),
    ("Chongqing", 29.5332, 106.5050),
    ("Istanbul", 41.0082, 28.9784),
    ("Kolkata", 22.5726, 88.3639),
    ("Manila", 14.5995, 120.9842),
    ("Lagos", 6.5244, 3.3792),
    ("Rio de Janeiro", -22.9068, -43.1729),
    ("Tianjin", 39.0842, 117.2009),
    ("Kinshasa", -4.4419, 15.2663),
    ("Guangzhou", 23.1291, 113.2644),
    ("Los Angeles", 34.0522, -118.2437),
    ("Moscow", 55.7558, 37.6173),
    ("Shenzhen", 22.5431, 114.0579),
    ("Lahore", 31.5204, 74.3587),
    ("Bangalore", 12.9716, 77.5946),
    ("Paris", 48.8566, 2.3522),
    ("London", 51.5074, -0.1278),
    ("Berlin", 52.5200, 13.4050),
)


def read_site_catalog(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read sites from CSV (with a header), JSON Lines or Parquet, by file extension. Defaults to `MAJOR_CITIES`."""
    if path is None:
        return spark.createDataFrame(
            [(site_id, *city) for site_id, city in enumerate(MAJOR_CITIES, 1)],
            schemas.SITES,
        )
    reader = spark.read.schema(schemas.SITES)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, escape='"')
    if path.endswith((".json", ".jsonl")):
        return reader.json(path)
    return reader.parquet(path)
