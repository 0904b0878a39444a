"""Tests that Arrow uses the storage configured in Spark. Hosts and credentials are fake."""

import pickle

from shelfline.paths import open_location, qualified
from shelfline.session import temporary_settings

S3_SETTINGS = {
    "fs.s3a.endpoint": "store.invalid:9000",
    "fs.s3a.endpoint.region": "nowhere-1",
    "fs.s3a.access.key": "general",
    "fs.s3a.bucket.landing.access.key": "for-landing",
    "fs.s3a.secret.key": "made-up",
    "fs.s3a.path.style.access": "true",
    "fs.s3a.connection.ssl.enabled": "false",
}


def test_s3_settings_propagate_to_serialized_filesystem(spark):
    with temporary_settings(spark, S3_SETTINGS):
        filesystem, path = open_location("s3a://landing/raw/")
    _, (options,) = pickle.loads(pickle.dumps(filesystem)).__reduce__()
    expected = {
        "endpoint_override": "store.invalid:9000",
        "region": "nowhere-1",
        "access_key": "for-landing",
        "secret_key": "made-up",
        "scheme": "http",
        "force_virtual_addressing": False,
    }
    assert (
        path == "landing/raw" and {name: options[name] for name in expected} == expected
    )


def test_path_without_scheme_resolves_to_default_filesystem(spark):
    assert qualified("/data/x/") == "file:/data/x"
    with temporary_settings(spark, {"fs.defaultFS": "hdfs://cluster/"}):
        assert qualified("/data/x/") == "hdfs://cluster/data/x"
        assert (
            qualified("x") == f"hdfs://cluster/user/{spark.sparkContext.sparkUser()}/x"
        )
        assert qualified("file:///data/x") == "file:/data/x"
