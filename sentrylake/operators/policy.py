"""Deny rules over infrastructure configuration documents.

A document is ``{"lines": [text, ...], "resource": {type: {name: body}}}``;
a type may also hold its resources in an array.  Documents are parsed once to
``VariantType``, which keeps absent keys (SQL NULL from ``variant_get``),
JSON null (``is_variant_null``) and JSON false (``to_json(v) = 'false'``)
apart.  Every rule is a per-document predicate built from ``exists`` over the
type's resources, so the whole scan is one map-side pass with no shuffle.

Known gaps, kept on purpose because they define results: an absent
``public_access_block`` and an absent ``enable_key_rotation`` pass; an
explicit null ``block_public_acls`` or ``policy`` passes; a scalar ``"*"``
action passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsontext import is_json_object, parse_variant

# Keywords of the destructive-action rule, matched in lower-cased lines.
DESTRUCTIVE_KEYWORDS = ["destroy", "delete", "remove", "terminate"]
OPEN_CIDR = "0.0.0.0/0"
MIN_EKS_VERSION = (1, 25)

# Rule id, message and documented severity (None: no documented severity).
RULES = {
    "destructive_keywords": ("Destructive action forbidden: ", "Critical"),
    "s3_access_block": ("S3 bucket must have public_access_block enabled", "High"),
    "s3_public_acls": ("S3 must block public ACLs", "High"),
    "open_ingress": ("EC2 security group cannot allow 0.0.0.0/0 ingress", "Critical"),
    "iam_wildcard": ("IAM policy cannot use wildcard actions (*)", "Critical"),
    "kms_rotation": ("KMS key must have rotation enabled", "Medium"),
    "kms_key_policy": ("KMS key must have policy defined", "Medium"),
    "eks_public_access": ("EKS cluster cannot allow public access from 0.0.0.0/0", "High"),
    "eks_version": ("EKS cluster must use version 1.25 or higher", None),
}
INVALID_DOCUMENT = ("invalid_document", "Document is not valid JSON")
GRADE_ORDER = ["Critical", "High", "Medium"]


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Documents with ``v`` (variant) and ``valid`` (one JSON object, no repeated keys)."""
    return docs.select("doc_id", "doc", is_json_object(F.col("doc")).alias("valid"),
                       parse_variant(F.col("doc")).alias("v"))


def _get(v: str, path: str, typ: str) -> Column:
    return F.expr(f"try_variant_get({v}, '{path}', '{typ}')")


def resources_of(rtype: str) -> Column:
    """The bodies of one resource type: object values or array elements."""
    path = f"$.resource.{rtype}"
    return F.coalesce(F.map_values(_get("v", path, "map<string, variant>")),
                      _get("v", path, "array<variant>"))


def _members(x: Column) -> Column:
    """Elements of an array or values of an object held in a variant."""
    return F.coalesce(F.map_values(F.try_variant_get(x, "$", "map<string, variant>")),
                      F.try_variant_get(x, "$", "array<variant>"))


def _json_is(x: Column, text: str) -> Column:
    return F.coalesce(F.to_json(x) == F.lit(text), F.lit(False))


def _has_string(arr: Column, value: str) -> Column:
    return F.coalesce(F.exists(arr, lambda c: F.to_json(c) == F.lit(f'"{value}"')), F.lit(False))


def s3_access_block(b: Column) -> Column:
    x = F.try_variant_get(b, "$.public_access_block", "variant")
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def s3_public_acls(b: Column) -> Column:
    x = F.try_variant_get(b, "$.public_access_block.block_public_acls", "variant")
    return x.isNull() | _json_is(x, "false")


def open_ingress(b: Column) -> Column:
    rules = _members(F.try_variant_get(b, "$.ingress", "variant"))
    return F.coalesce(F.exists(rules, lambda r: _has_string(
        F.try_variant_get(r, "$.cidr_blocks", "array<variant>"), OPEN_CIDR)), F.lit(False))


def iam_wildcard(b: Column) -> Column:
    statements = _members(F.try_variant_get(b, "$.statement", "variant"))
    return F.coalesce(F.exists(statements, lambda s: _json_is(F.try_variant_get(s, "$.effect", "variant"), '"Allow"')
                               & _has_string(F.try_variant_get(s, "$.action", "array<variant>"), "*")),
                      F.lit(False))


def kms_rotation(b: Column) -> Column:
    return _json_is(F.try_variant_get(b, "$.enable_key_rotation", "variant"), "false")


def kms_key_policy(b: Column) -> Column:
    x = F.try_variant_get(b, "$.policy", "variant")
    return x.isNull() | _json_is(x, "false")


def eks_public_access(b: Column) -> Column:
    return _has_string(F.try_variant_get(b, "$.resources_vpc_config.public_access_cidrs", "array<variant>"), OPEN_CIDR)


def version_below(text: Column, minimum=MIN_EKS_VERSION) -> Column:
    """Dot-separated non-negative integers compared part by part, missing parts as 0."""
    parts = F.transform(F.split(text, r"\."), lambda p: p.try_cast("decimal(38,0)"))
    major, minor = minimum
    p0 = F.element_at(parts, 1)
    p1 = F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(0).cast("decimal(38,0)"))
    ok = text.rlike(r"^[0-9]+(\.[0-9]+)*\z") & p0.isNotNull()
    return F.coalesce(ok & ((p0 < major) | ((p0 == major) & (p1 < minor))), F.lit(False))


def eks_versions(doc: Column) -> Column:
    """The version of every cluster of a document, numbers as they are written (``1.30``, not ``1.3``).

    Parsers keep a number's value only, so numbers after the key ``version`` are
    quoted first.  No string can hold this key with plain quotes around it.
    """
    quoted = F.regexp_replace(doc, r'("version"[ \t\r\n]*:[ \t\r\n]*)(-?[0-9][-+.0-9eE]*)', '$1"$2"')

    def clusters(kind: str) -> Column:
        return F.from_json(quoted, f"resource struct<aws_eks_cluster: {kind}>")["resource"]["aws_eks_cluster"]

    bodies = F.coalesce(F.map_values(clusters("map<string, string>")), clusters("array<string>"))
    return F.transform(bodies, lambda body: F.from_json(body, "version string")["version"])


RESOURCE_RULES = {
    "s3_access_block": ("aws_s3_bucket", s3_access_block),
    "s3_public_acls": ("aws_s3_bucket", s3_public_acls),
    "open_ingress": ("aws_security_group", open_ingress),
    "iam_wildcard": ("aws_iam_role_policy", iam_wildcard),
    "kms_rotation": ("aws_kms_key", kms_rotation),
    "kms_key_policy": ("aws_kms_key", kms_key_policy),
    "eks_public_access": ("aws_eks_cluster", eks_public_access),
    "eks_version": ("eks_versions", lambda text: version_below(text)),
}


RESOURCE_TYPES = sorted({rtype for rtype, _ in RESOURCE_RULES.values()} - {"eks_versions"})


def _type_col(rtype: str) -> str:
    return f"_r_{rtype}"


def with_rule_inputs(parsed: DataFrame) -> DataFrame:
    """Project once what the rules read: the lower-cased lines and each type's resources.

    Lines are joined by U+0000, which no keyword contains, so a keyword found
    in the joined text lies within one line.  Projecting these first keeps
    each extraction to one evaluation per document.
    """
    lines = _get("v", "$.lines", "array<variant>")
    strings = F.transform(F.filter(lines, lambda x: F.schema_of_variant(x) == "STRING"),
                          lambda x: F.try_variant_get(x, "$", "string"))
    return parsed.select("doc_id", "valid",
                         F.lower(F.array_join(strings, "\u0000")).alias("_lines"),
                         F.when(_get("v", "$.resource.aws_eks_cluster", "variant").isNotNull(),
                                eks_versions(F.col("doc"))).alias(_type_col("eks_versions")),
                         *[resources_of(t).alias(_type_col(t)) for t in RESOURCE_TYPES])


def _one_of(ids: list[str]):
    return lambda rule: rule.isin(ids)


def keyword_hits() -> Column:
    """Array of (rule_id, msg) for each destructive keyword found in some line."""
    msg, _ = RULES["destructive_keywords"]
    text = F.col("_lines")
    hits = [F.when(F.coalesce(text.contains(k), F.lit(False)),
                   F.struct(F.lit("destructive_keywords").alias("rule_id"), F.lit(msg + k).alias("msg")))
            for k in DESTRUCTIVE_KEYWORDS]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def _any_of(rtype: str, pred) -> Column:
    return F.coalesce(F.exists(F.col(_type_col(rtype)), pred), F.lit(False))


def rule_hits(rule_ids=None) -> Column:
    """Array of (rule_id, msg) violated by a document projected by ``with_rule_inputs``."""
    rule_ids = list(RULES) if rule_ids is None else rule_ids
    parts = []
    if "destructive_keywords" in rule_ids:
        parts.append(keyword_hits())
    singles = []
    for rid in rule_ids:
        if rid in RESOURCE_RULES:
            rtype, pred = RESOURCE_RULES[rid]
            singles.append(F.when(_any_of(rtype, pred), F.struct(F.lit(rid).alias("rule_id"),
                                                                 F.lit(RULES[rid][0]).alias("msg"))))
    if singles:
        parts.append(F.filter(F.array(*singles), lambda x: x.isNotNull()))
    return F.flatten(F.array(*parts)) if len(parts) > 1 else parts[0]


def _invalid() -> Column:
    return F.array(F.struct(F.lit(INVALID_DOCUMENT[0]).alias("rule_id"), F.lit(INVALID_DOCUMENT[1]).alias("msg")))


def violations(docs: DataFrame, rule_ids=None, include_invalid: bool = True) -> DataFrame:
    """(doc_id, rule_id, msg) for the given rules; invalid documents get one row."""
    inputs = with_rule_inputs(parsed_documents(docs))
    none = F.array().cast("array<struct<rule_id:string,msg:string>>")
    hits = F.when(F.col("valid"), rule_hits(rule_ids)).otherwise(_invalid() if include_invalid else none)
    return (inputs.select("doc_id", F.explode(hits).alias("h"))
                  .select("doc_id", "h.rule_id", "h.msg"))


def rule_violations(docs: DataFrame, rule_id: str) -> DataFrame:
    return violations(docs, [rule_id], include_invalid=False)


def policy_scan(docs: DataFrame) -> DataFrame:
    return violations(docs).distinct()


def policy_gate(docs: DataFrame) -> DataFrame:
    """Per document: verdict, highest documented severity of its violations and their count."""
    inputs = with_rule_inputs(parsed_documents(docs))
    hits = F.array_distinct(F.when(F.col("valid"), rule_hits()).otherwise(_invalid()))
    rules = F.transform(hits, lambda h: h["rule_id"])
    grade = None
    for level in GRADE_ORDER:
        ids = [rid for rid, (_, sev) in RULES.items() if sev == level]
        cond = F.exists(rules, _one_of(ids))
        grade = F.when(cond, F.lit(level)) if grade is None else grade.when(cond, F.lit(level))
    n = F.size(hits).cast("long")
    return inputs.select("doc_id", F.when(n == 0, "pass").otherwise("fail").alias("verdict"),
                         grade.alias("grade"), n.alias("n_violations"))


def policy_regressions(docs: DataFrame) -> DataFrame:
    """Which version of a file introduced or fixed each rule violation.

    A path's versions follow each other by commit time, then ``doc_id``.  Invalid
    documents are passed over, and the first version introduces all it violates.
    """
    none = F.array().cast("array<string>")
    judged = (with_rule_inputs(parsed_documents(docs)).where("valid")
              .select("doc_id", F.array_distinct(F.transform(rule_hits(), lambda h: h["rule_id"])).alias("rules")))
    order = Window.partitionBy("path").orderBy("committed_at", "doc_id")
    versions = (judged.join(docs.select("doc_id", "path", "committed_at"), "doc_id")
                .withColumns({"previous_doc_id": F.lag("doc_id").over(order),
                              "before": F.coalesce(F.lag("rules").over(order), none)}))

    def changes(rules: Column, change: str) -> Column:
        return F.transform(rules, lambda rule: F.struct(rule.alias("rule_id"), F.lit(change).alias("change")))

    changed = F.concat(changes(F.array_except("rules", "before"), "introduced"),
                       changes(F.array_except("before", "rules"), "fixed"))
    return (versions.select("doc_id", "previous_doc_id", F.explode(changed).alias("c"))
            .select("doc_id", "c.rule_id", "c.change", "previous_doc_id"))


def policy_violation_summary(docs: DataFrame) -> DataFrame:
    """Per rule: documents violating it and distinct document texts among them."""
    scan = policy_scan(docs)
    texts = docs.select("doc_id", F.sha2("doc", 256).alias("_text"))
    return (scan.join(texts, "doc_id")
                .groupBy("rule_id")
                .agg(F.countDistinct("doc_id").alias("n_docs"), F.countDistinct("_text").alias("n_texts")))


def explode_config_resources(docs: DataFrame) -> DataFrame:
    """(doc_id, resource_type, name, body) for every resource of every valid document."""
    parsed = parsed_documents(docs).where(F.col("valid"))
    types = parsed.select("doc_id", F.explode(_get("v", "$.resource", "map<string, variant>")).alias("resource_type", "tv"))
    objs = types.select("doc_id", "resource_type",
                        F.explode(F.try_variant_get(F.col("tv"), "$", "map<string, variant>")).alias("name", "b"))
    arrs = (types.select("doc_id", "resource_type",
                         F.posexplode(F.try_variant_get(F.col("tv"), "$", "array<variant>")).alias("pos", "b"))
                 .select("doc_id", "resource_type", F.col("pos").cast("string").alias("name"), "b"))
    return objs.unionByName(arrs).select("doc_id", "resource_type", "name", F.to_json("b").alias("body"))
