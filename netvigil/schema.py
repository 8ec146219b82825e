"""The connection-record layout: 41 features, an optional label, and the
70-slot hashed feature vector built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 connection features in file order, with their declared types.
FEATURES: list[tuple[str, str]] = [
    ("duration", "bigint"),
    ("protocol_type", "string"),
    ("service", "string"),
    ("flag", "string"),
    ("src_bytes", "bigint"),
    ("dst_bytes", "bigint"),
    ("land", "bigint"),
    ("wrong_fragment", "bigint"),
    ("urgent", "bigint"),
    ("hot", "bigint"),
    ("num_failed_logins", "bigint"),
    ("logged_in", "bigint"),
    ("num_compromised", "bigint"),
    ("root_shell", "bigint"),
    ("su_attempted", "bigint"),
    ("num_root", "bigint"),
    ("num_file_creations", "bigint"),
    ("num_shells", "bigint"),
    ("num_access_files", "bigint"),
    ("num_outbound_cmds", "bigint"),
    ("is_host_login", "bigint"),
    ("is_guest_login", "bigint"),
    ("count", "bigint"),
    ("srv_count", "bigint"),
    ("serror_rate", "double"),
    ("srv_serror_rate", "double"),
    ("rerror_rate", "double"),
    ("srv_rerror_rate", "double"),
    ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"),
    ("srv_diff_host_rate", "double"),
    ("dst_host_count", "bigint"),
    ("dst_host_srv_count", "bigint"),
    ("dst_host_same_srv_rate", "double"),
    ("dst_host_diff_srv_rate", "double"),
    ("dst_host_same_src_port_rate", "double"),
    ("dst_host_srv_diff_host_rate", "double"),
    ("dst_host_serror_rate", "double"),
    ("dst_host_srv_serror_rate", "double"),
    ("dst_host_rerror_rate", "double"),
    ("dst_host_srv_rerror_rate", "double"),
]

FEATURE_NAMES: list[str] = [name for name, _ in FEATURES]
FEATURE_TYPES: dict[str, str] = dict(FEATURES)
LABEL = "label"
LABELED_NAMES: list[str] = FEATURE_NAMES + [LABEL]

CATEGORICAL: list[str] = ["protocol_type", "service", "flag"]
DOUBLE_FEATURES: list[str] = [n for n, t in FEATURES if t == "double"]
BIGINT_FEATURES: list[str] = [n for n, t in FEATURES if t == "bigint"]
# Numeric features after the three categorical blocks, in file order.
TAIL_NUMERIC: list[str] = [n for n in FEATURE_NAMES[1:] if n not in CATEGORICAL]

# Default hash widths for the three categorical blocks.
DEFAULT_BUCKETS: dict[str, int] = {"protocol_type": 8, "service": 16, "flag": 8}
# Short names used for per-column token and vector columns.
SHORT: dict[str, str] = {"protocol_type": "protocol", "service": "service", "flag": "flag"}

_SPARK_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType()}


def feature_struct(labeled: bool) -> T.StructType:
    """Declared schema of a headerless connection CSV (41 or 42 columns)."""
    fields = [T.StructField(n, _SPARK_TYPES[t], True) for n, t in FEATURES]
    if labeled:
        fields.append(T.StructField(LABEL, T.StringType(), True))
    return T.StructType(fields)


def slot_names(buckets: dict[str, int] | None = None) -> list[str]:
    """Readable name of every slot of the hashed feature vector."""
    widths = {**DEFAULT_BUCKETS, **(buckets or {})}
    names = ["duration"]
    for c in CATEGORICAL:
        names += [f"{c}#{b}" for b in range(widths[c])]
    return names + TAIL_NUMERIC


def vector_width(buckets: dict[str, int] | None = None) -> int:
    return len(slot_names(buckets))
