"""Role and grant audits: effective privileges per user, unmet privilege needs, role membership
and role grant listings.

A privilege row with a null database covers everything; a null table covers the whole database.
A need is matched against de-duplicated privileges by equality on each scope that would cover it
(exact table, whole database, everything), so it meets at most one partner per role and scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.sources.tables import read_table


def _memberships(members: DataFrame) -> DataFrame:
    return members.select("user_name", F.col("granted_role_name").alias("role_name"),
                          "granted_role_is_default").dropDuplicates()


def effective_grants(members: DataFrame, privileges: DataFrame) -> DataFrame:
    """Every (user, role, access, database, table, grant option, default flag) a membership yields."""
    grants = privileges.select("role_name", "access_type", "database", "table", "grant_option").dropDuplicates()
    return _memberships(members).join(grants, "role_name")


def effective_privileges(members: DataFrame, privileges: DataFrame) -> DataFrame:
    """Per user and privilege scope: roles granting it, any grant option, and whether only default roles grant it."""
    eff = effective_grants(members, privileges)
    return eff.groupBy("user_name", "access_type", "database", "table").agg(
        F.countDistinct("role_name").alias("via_roles"),
        F.max(F.when(F.col("grant_option") == 1, 1).otherwise(0)).cast("int").alias("grant_option"),
        F.bool_and(F.col("granted_role_is_default") == 1).alias("default_only"))


def access_audit(needs: DataFrame, members: DataFrame, privileges: DataFrame) -> DataFrame:
    """Required privileges that no granted role provides, with the user's role count and the reason.

    Starts from the needs: each meets the roles of its user, and looks up the three scopes that would
    cover it. The privileges of users who need nothing are never built.
    """
    need = ["user_name", "access_type", "database", "table"]
    roles = members.select("user_name", F.col("granted_role_name").alias("role_name"), F.lit(1).alias("held")).dropDuplicates()
    asked = needs.select(*need).dropDuplicates().join(roles, "user_name", "left")
    whole = F.lit(None).cast("string")
    scopes = F.array(F.struct(whole.alias("in_database"), whole.alias("in_table")),
                     F.struct(F.col("database").alias("in_database"), whole.alias("in_table")),
                     F.struct(F.col("database").alias("in_database"), F.when(F.col("database").isNotNull(), F.col("table")).alias("in_table")))
    asked = asked.select(*need, "role_name", "held", F.inline(F.array_distinct(scopes)))
    granted = privileges.select(
        F.col("role_name").alias("by_role"), F.col("access_type").alias("access"), F.col("database").alias("on_database"),
        F.when(F.col("database").isNotNull(), F.col("table")).alias("on_table"), F.lit(True).alias("met")).dropDuplicates()
    found = asked.join(granted, (F.col("role_name") == F.col("by_role")) & (F.col("access_type") == F.col("access"))
                       & F.col("in_database").eqNullSafe(F.col("on_database")) & F.col("in_table").eqNullSafe(F.col("on_table")), "left")
    held = F.struct("role_name")  # a role without a name counts as one
    return (found.groupBy(*need)
            .agg(F.countDistinct(F.when(F.col("held") == 1, held)).alias("roles"), F.max("met").alias("met"))
            .where("met is null")
            .select(*need, "roles", F.when(F.col("roles") == 0, F.lit("no_role")).otherwise(F.lit("privilege_missing")).alias("reason")))


def role_privilege_use(privileges: DataFrame, members: DataFrame, needs: DataFrame) -> DataFrame:
    """For each privilege of a role, how many members hold it and how many of them need it.

    A need is met by privileges on its table, on its whole database and on everything, so each need of a
    member looks up at most three scopes of a role; other roles of the member make no difference.
    """
    grant = ["role_name", "access_type", "database", "table"]
    roles = members.select("user_name", F.col("granted_role_name").alias("role_name")).dropDuplicates()
    held = roles.groupBy("role_name").agg(F.count("user_name").alias("members"))
    whole = F.lit(None).cast("string")
    scopes = F.array(F.struct(whole.alias("on_database"), whole.alias("on_table")),
                     F.struct(F.col("database").alias("on_database"), whole.alias("on_table")),
                     F.struct(F.col("database").alias("on_database"), F.when(F.col("database").isNotNull(), F.col("table")).alias("on_table")))
    needed = (needs.select("user_name", "access_type", "database", "table").dropDuplicates().join(roles, "user_name")
              .select("user_name", F.col("role_name").alias("by_role"), F.col("access_type").alias("access"), F.inline(F.array_distinct(scopes)))
              .distinct().groupBy("by_role", "access", "on_database", "on_table").agg(F.count(F.lit(1)).alias("needing")))
    scope_table = F.when(F.col("database").isNotNull(), F.col("table"))
    used = (privileges.select(*grant).dropDuplicates().join(held, "role_name", "left")
            .join(needed, (F.col("role_name") == F.col("by_role")) & (F.col("access_type") == F.col("access"))
                  & F.col("database").eqNullSafe(F.col("on_database")) & scope_table.eqNullSafe(F.col("on_table")), "left"))
    needing = F.coalesce("needing", F.lit(0))
    return used.select(*grant, F.coalesce("members", F.lit(0)).alias("members"), needing.alias("members_needing"), (needing == 0).alias("unused"))


def grant_repairs(needs: DataFrame, members: DataFrame, privileges: DataFrame) -> DataFrame:
    """For each privilege that a user needs and lacks, the role of theirs that should get it.

    That is the role in which fewest members would gain the privilege without a need, then the one in which
    fewest would gain it at all. Members who hold it already are counted at the widest scope that gives it to
    them: everything, the database, or the table. So those of a role that grants a whole database are counted once,
    not for every table that somebody asks for.
    """
    asked = ["access_type", "database", "table"]
    roles = members.select("user_name", F.col("granted_role_name").alias("role_name")).dropDuplicates()
    # A struct compares its missing fields as equal.
    open_needs = access_audit(needs, members, privileges).where("roles > 0").select("user_name", F.struct(*asked).alias("asked"))
    choices = open_needs.join(roles, "user_name")
    wanting = choices.groupBy("role_name", "asked").agg(F.count(F.lit(1)).alias("wanting"))

    granted = privileges.select("role_name", "access_type", "database", F.when(F.col("database").isNotNull(), F.col("table")).alias("table"))
    scopes = {"everything": granted.where("database is null"), "on_database": granted.where("database is not null and table is null"),
              "on_table": granted.where("table is not null").join(wanting.select("asked.*").distinct(), asked, "left_semi")}
    cost, wider = wanting.select("role_name", "asked", "wanting", "asked.*"), []
    for depth, (name, grants) in enumerate(scopes.items(), 1):
        holders = grants.join(roles, "role_name").select("user_name", *asked[:depth]).distinct()
        only_here = holders
        for width, others in enumerate(wider, 1):
            only_here = only_here.join(others, ["user_name", *asked[:width]], "left_anti")
        wider.append(holders)
        holding = only_here.join(roles, "user_name").groupBy("role_name", *asked[:depth]).agg(F.count(F.lit(1)).alias(name))
        cost = cost.join(holding, ["role_name", *asked[:depth]], "left")
    sizes = roles.groupBy("role_name").agg(F.count("user_name").alias("members"))
    gaining = F.col("members") - sum(F.coalesce(name, F.lit(0)) for name in scopes)
    cost = cost.join(sizes, "role_name").select("role_name", "asked", gaining.alias("gaining"), (gaining - F.col("wanting")).alias("unneeded"))
    best = (choices.join(cost, ["role_name", "asked"]).groupBy("user_name", "asked")
            .agg(F.min(F.struct("unneeded", "gaining", "role_name")).alias("best")))
    return best.select("user_name", "asked.*", "best.role_name", "best.gaining", "best.unneeded")


def role_assignment_report(members: DataFrame, user: str | None = None) -> DataFrame:
    """Roles granted to users with their default flag, optionally for one user."""
    rows = members if user is None else members.where(F.col("user_name") == F.lit(user))
    return rows.select("user_name", "granted_role_name", "granted_role_is_default").dropDuplicates()


def role_grants_report(privileges: DataFrame, role: str) -> DataFrame:
    """Privileges held by one role, by access type (null database or table means all)."""
    rows = privileges.where(F.col("role_name") == F.lit(role))
    return (rows.select("access_type", "database", "table", "grant_option").dropDuplicates()
                .orderBy(F.col("access_type").asc(), F.col("database").asc_nulls_first(),
                         F.col("table").asc_nulls_first(), F.col("grant_option").asc()))


# ---------------------------------------------------------------- loaders over a data folder

def run_role_privilege_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return role_privilege_use(*(read_table(spark, data_dir, name) for name in ("role_privileges", "role_members", "access_needs")))


def run_grant_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return grant_repairs(*(read_table(spark, data_dir, name) for name in ("access_needs", "role_members", "role_privileges")))


def run_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_audit(read_table(spark, data_dir, "access_needs"), read_table(spark, data_dir, "role_members"),
                        read_table(spark, data_dir, "role_privileges"))


def run_effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_privileges(read_table(spark, data_dir, "role_members"),
                                read_table(spark, data_dir, "role_privileges"))


def run_role_assignment_report(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    return role_assignment_report(read_table(spark, data_dir, "role_members"), user)


def run_role_grants_report(spark: SparkSession, data_dir: str, role: str = "reader") -> DataFrame:
    return role_grants_report(read_table(spark, data_dir, "role_privileges"), role)


# ---------------------------------------------------------------- the same results in SQL

ACCESS_AUDIT_SQL = """
WITH want AS (SELECT DISTINCT user_name, access_type, database, "table" FROM access_needs),
eff AS (SELECT DISTINCT m.user_name, p.access_type, p.database, p."table"
        FROM role_members m JOIN role_privileges p ON p.role_name = m.granted_role_name),
roles AS (SELECT user_name, count(DISTINCT granted_role_name) AS roles FROM role_members GROUP BY user_name)
SELECT w.user_name, w.access_type, w.database, w."table", coalesce(r.roles, 0)::BIGINT AS roles,
       CASE WHEN coalesce(r.roles, 0) = 0 THEN 'no_role' ELSE 'privilege_missing' END AS reason
FROM want w LEFT JOIN roles r USING (user_name)
WHERE NOT EXISTS (SELECT 1 FROM eff e
                  WHERE e.user_name = w.user_name AND e.access_type = w.access_type
                    AND (e.database IS NULL
                         OR (e.database = w.database AND (e."table" IS NULL OR e."table" = w."table"))))
"""

EFFECTIVE_PRIVILEGES_SQL = """
SELECT m.user_name, p.access_type, p.database, p."table", count(DISTINCT p.role_name)::BIGINT AS via_roles,
       max(CASE WHEN p.grant_option = 1 THEN 1 ELSE 0 END)::INTEGER AS grant_option,
       bool_and(m.granted_role_is_default = 1) AS default_only
FROM role_members m JOIN role_privileges p ON p.role_name = m.granted_role_name
GROUP BY m.user_name, p.access_type, p.database, p."table"
"""

ROLE_ASSIGNMENT_REPORT_SQL = """
SELECT DISTINCT user_name, granted_role_name, granted_role_is_default FROM role_members
"""

ROLE_GRANTS_REPORT_SQL = """
SELECT DISTINCT access_type, database, "table", grant_option FROM role_privileges WHERE role_name = 'reader'
ORDER BY access_type, database NULLS FIRST, "table" NULLS FIRST, grant_option
"""

ROLE_PRIVILEGE_USE_SQL = """
WITH p AS (SELECT DISTINCT role_name, access_type, database, "table" FROM role_privileges),
m AS (SELECT DISTINCT granted_role_name AS role_name, user_name FROM role_members)
SELECT p.*, count(DISTINCT m.user_name) AS members, count(DISTINCT n.user_name) AS members_needing,
       count(DISTINCT n.user_name) = 0 AS unused
FROM p LEFT JOIN m USING (role_name)
LEFT JOIN access_needs n ON n.user_name = m.user_name AND n.access_type = p.access_type
  AND (p.database IS NULL OR (n.database = p.database AND (p."table" IS NULL OR n."table" = p."table")))
GROUP BY ALL
"""

GRANT_REPAIRS_SQL = """
WITH m AS (SELECT DISTINCT user_name, granted_role_name AS role_name FROM role_members),
asked AS (SELECT DISTINCT access_type, database, "table" FROM access_needs),
holds AS (SELECT DISTINCT m.user_name, a.access_type, a.database, a."table"
          FROM asked a JOIN role_privileges p ON p.access_type = a.access_type
            AND (p.database IS NULL OR (p.database = a.database AND (p."table" IS NULL OR p."table" = a."table")))
          JOIN m USING (role_name)),
gains AS (SELECT m.role_name, m.user_name, a.access_type, a.database, a."table",
                 EXISTS (SELECT 1 FROM access_needs n WHERE n.user_name = m.user_name AND n.access_type = a.access_type
                         AND n.database IS NOT DISTINCT FROM a.database AND n."table" IS NOT DISTINCT FROM a."table") AS needed
          FROM m CROSS JOIN asked a
          WHERE NOT EXISTS (SELECT 1 FROM holds h WHERE h.user_name = m.user_name AND h.access_type = a.access_type
                            AND h.database IS NOT DISTINCT FROM a.database AND h."table" IS NOT DISTINCT FROM a."table")),
cost AS (SELECT role_name, access_type, database, "table", count(*) AS gaining, count(*) FILTER (WHERE NOT needed) AS unneeded
         FROM gains GROUP BY ALL)
SELECT g.user_name, g.access_type, g.database, g."table", c.role_name, c.gaining, c.unneeded
FROM gains g JOIN cost c ON c.role_name = g.role_name AND c.access_type = g.access_type
  AND c.database IS NOT DISTINCT FROM g.database AND c."table" IS NOT DISTINCT FROM g."table"
WHERE g.needed
QUALIFY row_number() OVER (PARTITION BY g.user_name, g.access_type, g.database, g."table"
                           ORDER BY c.unneeded, c.gaining, c.role_name) = 1
"""
