"""Compliance jobs over the configuration documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import policy as pol
from ..sources.tables import read_table
from .common import start
from .outputs import output_dir
from ..session import materialize


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return read_table(spark, data_dir, "config_docs")


def explode_config_resources(spark, data_dir):
    return pol.explode_config_resources(_docs(spark, data_dir))


def policy_destructive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with lines that mention destroy, delete, remove or terminate."""
    return pol.rule_violations(_docs(spark, data_dir), "destructive_keywords")


def policy_s3_access_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with S3 buckets whose public_access_block is explicitly null."""
    return pol.rule_violations(_docs(spark, data_dir), "s3_access_block")


def policy_s3_public_acls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with S3 buckets that do not block public ACLs."""
    return pol.rule_violations(_docs(spark, data_dir), "s3_public_acls")


def policy_open_ingress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with security groups with ingress open to 0.0.0.0/0."""
    return pol.rule_violations(_docs(spark, data_dir), "open_ingress")


def policy_iam_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with IAM role policies allowing the wildcard action."""
    return pol.rule_violations(_docs(spark, data_dir), "iam_wildcard")


def policy_kms_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with KMS keys with rotation explicitly disabled."""
    return pol.rule_violations(_docs(spark, data_dir), "kms_rotation")


def policy_kms_key_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with KMS keys without a key policy."""
    return pol.rule_violations(_docs(spark, data_dir), "kms_key_policy")


def policy_eks_public_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with EKS clusters with public access from 0.0.0.0/0."""
    return pol.rule_violations(_docs(spark, data_dir), "eks_public_access")


def policy_eks_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with EKS clusters older than 1.25."""
    return pol.rule_violations(_docs(spark, data_dir), "eks_version")


def policy_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine rules plus invalid documents; the violations table is written."""
    found = materialize(pol.policy_scan(_docs(spark, data_dir)))
    found.write.parquet(output_dir(spark, "violations"))
    return found


def policy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.policy_gate(_docs(spark, data_dir))


def policy_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commit that introduced or fixed each violation of a configuration file."""
    return pol.policy_regressions(_docs(spark, data_dir))


def policy_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.policy_violation_summary(_docs(spark, data_dir))
