"""Typed payloads: narrow schemas for the entities event payloads carry.

Each schema names only the fields an operator reads, so ``from_json`` skips
the rest of the document.  Timestamps are kept as text here and converted by
:func:`forgelake.functions.time.rfc3339`, which accepts RFC 3339 only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.functions.json import bind
from forgelake.functions.time import rfc3339

USER = "struct<id:bigint,login:string>"
LABEL = "struct<id:bigint,name:string>"
MILESTONE = "struct<id:bigint,number:bigint,title:string,state:string>"

# ``pull_request`` is read as text so that its presence (any non-null value)
# can be tested without describing its shape.
ISSUE = (f"struct<id:bigint,number:bigint,state:string,title:string,body:string,user:{USER},"
         f"labels:array<{LABEL}>,assignee:{USER},milestone:{MILESTONE},comments:bigint,"
         "created_at:string,updated_at:string,closed_at:string,pull_request:string>")

COMMENT = (f"struct<id:bigint,body:string,user:{USER},created_at:string,updated_at:string,"
           "author_association:string>")

PULL_REQUEST = (f"struct<id:bigint,number:bigint,state:string,title:string,merged:boolean,user:{USER},"
                "created_at:string,updated_at:string,closed_at:string,merged_at:string,"
                "head:struct<ref:string,sha:string,label:string>,base:struct<ref:string,sha:string,label:string>,"
                "comments:bigint,review_comments:bigint,commits:bigint,additions:bigint,deletions:bigint,"
                "changed_files:bigint,draft:boolean,merge_commit_sha:string>")

REVIEW = f"struct<id:bigint,state:string,user:{USER},submitted_at:string,commit_id:string>"

RELEASE = (f"struct<id:bigint,tag_name:string,name:string,draft:boolean,prerelease:boolean,"
           f"created_at:string,published_at:string,target_commitish:string,author:{USER}>")

FORKEE = f"struct<id:bigint,full_name:string,name:string,owner:{USER},fork:boolean,created_at:string>"

# Payload schemas by event type (the fields the library reads).
PAYLOADS = {
    "IssuesEvent": f"struct<action:string,issue:{ISSUE},assignee:{USER},label:{LABEL}>",
    "IssueCommentEvent": f"struct<action:string,issue:{ISSUE},comment:{COMMENT}>",
    "PullRequestEvent": f"struct<action:string,number:bigint,pull_request:{PULL_REQUEST}>",
    "PullRequestReviewEvent": f"struct<action:string,review:{REVIEW},pull_request:{PULL_REQUEST}>",
    "PullRequestReviewCommentEvent": f"struct<action:string,comment:{COMMENT},pull_request:{PULL_REQUEST}>",
    "ReleaseEvent": f"struct<action:string,release:{RELEASE}>",
    "ForkEvent": f"struct<forkee:{FORKEE}>",
    "CreateEvent": "struct<ref:string,ref_type:string,master_branch:string,description:string,pusher_type:string>",
    "DeleteEvent": "struct<ref:string,ref_type:string,pusher_type:string>",
    "PushEvent": "struct<ref:string,head:string,before:string,push_id:bigint,size:bigint,distinct_size:bigint>",
    "WatchEvent": "struct<action:string>",
    "MemberEvent": f"struct<action:string,member:{USER}>",
}


def with_payload(events: DataFrame, ddl: str, name: str = "p") -> DataFrame:
    """Parse ``payload`` of the stored line once, as column ``name``."""
    return bind(events, **{name: F.from_json("data", f"struct<payload:{ddl}>").getField("payload")})


def of_types(events: DataFrame, ddl: str, *types: str) -> DataFrame:
    """Events of the given types with their payload parsed as ``p``."""
    return with_payload(events.filter(F.col("type").isin(*types)), ddl)


def union_schema(*types: str) -> str:
    """One payload schema holding the fields of several event types."""
    fields: dict[str, str] = {}
    for t in types:
        inner = PAYLOADS[t][len("struct<"):-1]
        depth, start = 0, 0
        for i, ch in enumerate(inner + ","):
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            elif ch == "," and depth == 0:
                part = inner[start:i]
                name, _, typ = part.partition(":")
                fields.setdefault(name, typ)
                start = i + 1
    return "struct<" + ",".join(f"{k}:{v}" for k, v in fields.items()) + ">"


def label_names(labels: Column) -> Column:
    """Names of a label array in order; an empty list when there are none."""
    return F.coalesce(F.transform(labels, lambda l: l.getField("name")), F.array().cast("array<string>"))


def issue_payloads(events: DataFrame) -> DataFrame:
    """Typed rows of IssuesEvent: the action and the issue snapshot of each event."""
    df = of_types(events, PAYLOADS["IssuesEvent"], "IssuesEvent")
    i = F.col("p.issue")
    return df.select(
        "event_id", "repo_id", F.col("created_at").alias("event_time"),
        F.col("p.action").alias("action"),
        i.getField("id").alias("issue_id"), i.getField("number").alias("number"),
        i.getField("state").alias("state"), i.getField("title").alias("title"),
        i.getField("user").getField("login").alias("user_login"),
        label_names(i.getField("labels")).alias("label_names"),
        i.getField("assignee").getField("login").alias("assignee_login"),
        i.getField("milestone").getField("id").alias("milestone_id"),
        i.getField("comments").alias("comments"),
        rfc3339(i.getField("created_at")).alias("created_at"),
        rfc3339(i.getField("updated_at")).alias("updated_at"),
        rfc3339(i.getField("closed_at")).alias("closed_at"),
        i.getField("pull_request").isNotNull().alias("is_pull_request"),
    )


def pull_request_payloads(events: DataFrame) -> DataFrame:
    """Typed rows of PullRequestEvent: the action and the pull request snapshot."""
    df = of_types(events, PAYLOADS["PullRequestEvent"], "PullRequestEvent")
    pr = F.col("p.pull_request")
    return df.select(
        "event_id", "repo_id", F.col("created_at").alias("event_time"),
        F.col("p.action").alias("action"), F.col("p.number").alias("number"),
        pr.getField("id").alias("pr_id"), pr.getField("state").alias("state"),
        pr.getField("merged").alias("merged"),
        rfc3339(pr.getField("created_at")).alias("created_at"),
        rfc3339(pr.getField("merged_at")).alias("merged_at"),
        rfc3339(pr.getField("closed_at")).alias("closed_at"),
        pr.getField("head").getField("ref").alias("head_ref"),
        pr.getField("head").getField("sha").alias("head_sha"),
        pr.getField("base").getField("ref").alias("base_ref"),
        pr.getField("user").getField("login").alias("user_login"),
        *[pr.getField(c).alias(c) for c in ("comments", "review_comments", "commits", "additions",
                                            "deletions", "changed_files")],
    )


# --------------------------------------------------------------------------- registry of all event types

REPO = f"struct<id:bigint,name:string,full_name:string,private:boolean,fork:boolean,default_branch:string,owner:{USER}>"
ORG = "struct<id:bigint,login:string>"
TEAM = "struct<id:bigint,name:string,slug:string,permission:string,privacy:string>"
CHANGE = "struct<title:struct<from:string>,body:struct<from:string>>"
CHECK_SUITE = "struct<id:bigint,head_branch:string,head_sha:string,status:string,conclusion:string>"
CHECK_RUN = (f"struct<id:bigint,head_sha:string,external_id:string,status:string,conclusion:string,"
             f"started_at:string,completed_at:string,name:string,check_suite:{CHECK_SUITE}>")
DEPLOYMENT = (f"struct<id:bigint,sha:string,ref:string,task:string,environment:string,description:string,"
              f"creator:{USER},created_at:string,updated_at:string>")
DEPLOYMENT_STATUS = f"struct<id:bigint,state:string,creator:{USER},description:string,created_at:string,updated_at:string>"
KEY = "struct<id:bigint,key:string,title:string,read_only:boolean>"
HOOK = "struct<id:bigint,events:array<string>,active:boolean,created_at:string,updated_at:string>"
PROJECT = f"struct<id:bigint,name:string,body:string,number:bigint,state:string,creator:{USER}>"
PROJECT_CARD = "struct<id:bigint,note:string,archived:boolean,column_id:bigint,project_id:bigint>"
PROJECT_COLUMN = "struct<id:bigint,name:string>"
PUSH_COMMIT = ("struct<sha:string,id:string,message:string,distinct:boolean,timestamp:string,"
               "author:struct<name:string,email:string>,committer:struct<name:string,email:string>,"
               "added:array<string>,removed:array<string>,modified:array<string>>")
PLAN = "struct<id:bigint,name:string,monthly_price_in_cents:bigint,yearly_price_in_cents:bigint>"
PURCHASE = f"struct<billing_cycle:string,unit_count:bigint,on_free_trial:boolean,plan:{PLAN}>"

# Own payload fields of every event type (nested entities cut to the fields
# an analysis reads).  Unknown types are kept as generic JSON instead.
EVENT_PAYLOADS = {
    "CheckRunEvent": f"struct<action:string,check_run:{CHECK_RUN},requested_action:struct<identifier:string>>",
    "CheckSuiteEvent": f"struct<action:string,check_suite:{CHECK_SUITE}>",
    "CommitCommentEvent": f"struct<action:string,comment:struct<id:bigint,commit_id:string,user:{USER},body:string,path:string,position:bigint,created_at:string,updated_at:string>>",
    "CreateEvent": PAYLOADS["CreateEvent"],
    "DeleteEvent": PAYLOADS["DeleteEvent"],
    "DeployKeyEvent": f"struct<action:string,key:{KEY}>",
    "DeploymentEvent": f"struct<deployment:{DEPLOYMENT}>",
    "DeploymentStatusEvent": f"struct<deployment:{DEPLOYMENT},deployment_status:{DEPLOYMENT_STATUS}>",
    "ForkEvent": PAYLOADS["ForkEvent"],
    "GitHubAppAuthorizationEvent": "struct<action:string>",
    "GollumEvent": "struct<pages:array<struct<page_name:string,title:string,summary:string,action:string,sha:string>>>",
    "InstallationEvent": f"struct<action:string,repositories:array<{REPO}>>",
    "InstallationRepositoriesEvent": (f"struct<action:string,repositories_added:array<{REPO}>,"
                                      f"repositories_removed:array<{REPO}>,repository_selection:string>"),
    "IssueCommentEvent": f"struct<action:string,issue:{ISSUE},comment:{COMMENT},changes:{CHANGE}>",
    "IssuesEvent": f"struct<action:string,issue:{ISSUE},assignee:{USER},label:{LABEL},changes:{CHANGE}>",
    "LabelEvent": f"struct<action:string,label:{LABEL},changes:{CHANGE}>",
    "MarketplacePurchaseEvent": (f"struct<action:string,effective_date:string,marketplace_purchase:{PURCHASE},"
                                 f"previous_marketplace_purchase:{PURCHASE}>"),
    "MemberEvent": PAYLOADS["MemberEvent"],
    "MembershipEvent": f"struct<action:string,scope:string,member:{USER},team:{TEAM}>",
    "MetaEvent": f"struct<action:string,hook_id:bigint,hook:{HOOK}>",
    "MilestoneEvent": f"struct<action:string,milestone:{MILESTONE},changes:{CHANGE}>",
    "OrganizationEvent": (f"struct<action:string,invitation:struct<id:bigint,login:string,email:string,role:string>,"
                          f"membership:struct<state:string,role:string,user:{USER},organization:{ORG}>>"),
    "OrgBlockEvent": f"struct<action:string,blocked_user:{USER}>",
    "PageBuildEvent": f"struct<id:bigint,build:struct<status:string,commit:string,duration:bigint,pusher:{USER},created_at:string,updated_at:string>>",
    "PingEvent": f"struct<zen:string,hook_id:bigint,hook:{HOOK}>",
    "ProjectEvent": f"struct<action:string,project:{PROJECT},changes:struct<name:struct<from:string>,body:struct<from:string>>>",
    "ProjectCardEvent": f"struct<action:string,after_id:bigint,project_card:{PROJECT_CARD},changes:struct<note:struct<from:string>>>",
    "ProjectColumnEvent": f"struct<action:string,after_id:bigint,project_column:{PROJECT_COLUMN},changes:struct<name:struct<from:string>>>",
    "PublicEvent": "struct<>",
    "PullRequestEvent": (f"struct<action:string,number:bigint,pull_request:{PULL_REQUEST},assignee:{USER},"
                         f"requested_reviewer:{USER},label:{LABEL},changes:{CHANGE}>"),
    "PullRequestReviewEvent": PAYLOADS["PullRequestReviewEvent"],
    "PullRequestReviewCommentEvent": f"struct<action:string,comment:{COMMENT},pull_request:{PULL_REQUEST},changes:{CHANGE}>",
    "PushEvent": (f"struct<push_id:bigint,head:string,ref:string,size:bigint,commits:array<{PUSH_COMMIT}>,before:string,"
                  f"distinct_size:bigint,after:string,created:boolean,deleted:boolean,forced:boolean,base_ref:string,"
                  f"compare:string,head_commit:{PUSH_COMMIT},pusher:struct<name:string,email:string>>"),
    "ReleaseEvent": PAYLOADS["ReleaseEvent"],
    "RepositoryEvent": "struct<action:string>",
    "RepositoryVulnerabilityAlertEvent": "struct<action:string,alert:struct<id:bigint,affected_range:string,affected_package_name:string,fixed_in:string>>",
    "StarEvent": "struct<action:string,starred_at:string>",
    "StatusEvent": ("struct<sha:string,state:string,description:string,target_url:string,"
                    "branches:array<struct<name:string>>,id:bigint,name:string,context:string,"
                    "created_at:string,updated_at:string>"),
    "TeamEvent": f"struct<action:string,team:{TEAM},changes:struct<name:struct<from:string>>>",
    "TeamAddEvent": f"struct<team:{TEAM}>",
    "WatchEvent": PAYLOADS["WatchEvent"],
}

# Fields every webhook body carries besides the event's own.
WEBHOOK_COMMON = f"repository:{REPO},organization:{ORG},sender:{USER},installation:struct<id:bigint>"


def typed_schema(event_type: str, webhook: bool = False) -> str:
    """Payload schema of an event type; webhook bodies add the common fields."""
    ddl = EVENT_PAYLOADS[event_type]
    if not webhook:
        return ddl
    inner = ddl[len("struct<"):-1]
    return f"struct<{inner + ',' if inner else ''}{WEBHOOK_COMMON}>"


def typed_payloads(events: DataFrame, event_type: str) -> DataFrame:
    """Events of one type with their payload decoded into its own typed struct."""
    return (with_payload(events.filter(F.col("type") == event_type), typed_schema(event_type))
            .select("event_id", "repo_id", "created_at", F.col("p").alias("payload")))


def typed_deliveries(store: DataFrame, event_type: str) -> DataFrame:
    """Accepted webhook deliveries of one event type with the body decoded."""
    return (store.filter(F.col("event_type") == event_type)
            .select("delivery_id", "received_at", "repo_id",
                    F.from_json("payload", typed_schema(event_type, webhook=True)).alias("payload")))


def payload_structs(event_type: Column, text: Column, webhook: bool) -> list[Column]:
    """One column per event type, named for it: the payload as a struct where the row is of that type, else null.

    ``untyped`` holds the payload text of other types.  A type whose payload
    has no fields of its own has no column.
    """
    schemas = {t: typed_schema(t, webhook) for t in EVENT_PAYLOADS}
    return [*(F.when(event_type == t, F.from_json(text, ddl)).alias(t) for t, ddl in schemas.items() if ddl != "struct<>"),
            F.when(~F.coalesce(event_type.isin(list(schemas)), F.lit(False)), text).alias("untyped")]


def write_typed_tables(rows: DataFrame, path: str, payload: str, webhook: bool = False) -> None:
    """Decode payloads of all event types in one pass and write a table for each.

    ``rows`` has ``event_type``, the payload as text in ``payload``, and key
    columns, which every table keeps.  Rows move to their type's files first,
    in parts of even size, so that a frequent type is split and a rare one
    does not leave a file in every task.
    """
    keys = [c for c in rows.columns if c not in (payload, "event_type")]
    (rows.hint("rebalance", "event_type")
     .select(*keys, *payload_structs(F.col("event_type"), F.col(payload), webhook), "event_type")
     .write.partitionBy("event_type").parquet(path))


def typed_table(spark: SparkSession, path: str, event_type: str, keys: str, webhook: bool = False) -> DataFrame:
    """One type's table as :func:`write_typed_tables` wrote it: the key columns (given as DDL) and a column per payload field."""
    fields = typed_schema(event_type, webhook)
    table = spark.read.schema(f"{keys}, event_type string" + (f", {event_type} {fields}" if fields != "struct<>" else "")).parquet(path)
    own = table.filter(F.col("event_type") == event_type).drop("event_type")
    return own if fields == "struct<>" else own.select(*own.columns[:-1], f"{event_type}.*")
