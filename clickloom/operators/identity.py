"""Identity resolution: stitching login IDs and cookies into person-level keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    lit,
    nvl,
    when,
)

from clickloom.functions.values import null_if_empty
from clickloom.operators.components import connected_components
from clickloom.relational import (
    explode_structs,
    null_safe_join,
    named_struct,
    with_group_aggregates,
)
from clickloom.runtime import materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map each login ID and cookie to a `person_key`, with that person's login and cookie counts.

    A row with both IDs links them. Each connected component is one person, keyed by its smallest
    login ID. A cookie never seen with a login is treated as a separate person.
    """
    login = null_if_empty("login_id").cast("string")
    cookie = null_if_empty("cookie_id")
    pairs = materialize(
        events.select(login.alias("login"), cookie.alias("cookie")).distinct()
    )

    # Assign graph nodes: a login maps to itself, and a cookie to the smallest login seen with it.
    exploded_ids = explode_structs(
        named_struct(kind=lit(kind), identity=kind) for kind in ("login", "cookie")
    )
    identities = pairs.select(exploded_ids, "login").filter(col("identity").isNotNull())
    identities = identities.groupBy("kind", "identity").agg(
        F.min("login").alias("node")
    )
    identities = materialize(identities)

    # Only cookies shared by several logins produce edges, each forming a star graph of its logins.
    is_cookie = col("kind") == "cookie"
    cookie_nodes = (
        identities.filter(is_cookie)
        .select(col("identity").alias("cookie"), "node")
        .dropna()
    )
    edges = null_safe_join(pairs.dropna(), cookie_nodes, ["cookie"], "inner").filter(
        "login != node"
    )
    components = connected_components(
        edges.selectExpr("login AS a", "node AS b").distinct()
    )

    person_key = concat(lit("login:"), nvl("component", "node")).alias("person_key")
    resolved = null_safe_join(identities.dropna(), components, ["node"])
    resolved = resolved.select("kind", "identity", person_key)
    authenticated = with_group_aggregates(
        materialize(resolved),
        ["person_key"],
        logins=count_if(~is_cookie),
        cookies=count_if(is_cookie),
    )
    anonymous = identities.filter(isnull("node")).select(
        "kind",
        "identity",
        concat(lit("cookie:"), "identity").alias("person_key"),
        lit(0).alias("logins"),
        lit(1).alias("cookies"),
    )
    return authenticated.unionByName(anonymous)


def apply_stitched_identities(events: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Replace each event's `user_key` with the `person_key` from `stitch_identities`.

    User-level analyses of the result count people. Rows without an identity get a null `user_key`.
    """
    login = null_if_empty("login_id").cast("string")
    keyed_events = events.withColumns(
        {
            "kind": when(login.isNotNull(), "login").otherwise("cookie"),
            "identity": coalesce(login, null_if_empty("cookie_id")),
        }
    )
    resolved = null_safe_join(keyed_events, identity_map, ["kind", "identity"])
    return resolved.withColumn("user_key", col("person_key")).select(*events.columns)
