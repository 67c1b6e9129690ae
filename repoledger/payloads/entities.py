"""Spark schemas for the entities in event payloads. Field names match the site's JSON keys.

Every field is nullable. Where an entity is recursive, the nested instance is limited to its
identifying fields.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_struct(
    *,
    integers: str = "",
    texts: str = "",
    flags: str = "",
    times: str = "",
    links: str | None = None,
    **nested_fields: DataType,
) -> StructType:
    """Build a struct from space-separated scalar field names per type, plus nested fields by keyword.

    Passing ``links``, even if empty, adds ``url``, ``node_id`` and a ``<link>_url`` field per link.
    """
    if links is not None:
        texts = " ".join(
            [texts, "url node_id", *(f"{link}_url" for link in links.split())]
        )
    scalar_fields = (
        (integers, LongType()),
        (texts, StringType()),
        (flags, BooleanType()),
        (times, TimestampType()),
    )
    fields = {
        name: data_type for names, data_type in scalar_fields for name in names.split()
    } | nested_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_changes_struct(*edited_fields: str, **nested_fields: DataType) -> StructType:
    """Build the ``changes`` struct, which holds the previous value of each edited string field."""
    return build_struct(
        **dict.fromkeys(edited_fields, build_struct(texts="from")), **nested_fields
    )


STRING_ARRAY = ArrayType(StringType())
PERMISSIONS = MapType(StringType(), BooleanType())

_CREATED_UPDATED = "created_at updated_at"
_PROFILE_STRING_FIELDS = "login name type email company blog location"
_PROFILE_INTEGER_FIELDS = (
    "id followers following public_repos public_gists private_gists"
    " total_private_repos owned_private_repos collaborators disk_usage"
)
_PLAN = build_struct(integers="space collaborators private_repos", texts="name")

USER = build_struct(
    integers=_PROFILE_INTEGER_FIELDS,
    texts=f"{_PROFILE_STRING_FIELDS} bio gravatar_id",
    flags="site_admin hireable two_factor_authentication",
    times=f"{_CREATED_UPDATED} suspended_at",
    links="avatar html events following followers gists organizations received_events repos starred subscriptions",
    plan=_PLAN,
    permissions=PERMISSIONS,
)
ORGANIZATION = build_struct(
    integers=_PROFILE_INTEGER_FIELDS,
    texts=f"{_PROFILE_STRING_FIELDS} description billing_email default_repository_permission default_repository_settings",
    flags="two_factor_requirement_enabled members_can_create_repositories",
    times=_CREATED_UPDATED,
    links="avatar html events hooks issues members public_members repos",
    plan=_PLAN,
)

# Minimal repository reference, nested in repositories and checks.
REPOSITORY_LINK = build_struct(integers="id", texts="name full_name", links="html")

_REPOSITORY_SCALARS = {
    "integers": (
        "id size stargazers_count watchers_count subscribers_count forks_count network_count open_issues_count team_id"
    ),
    "texts": (
        "name full_name description homepage language default_branch master_branch"
        " license_template gitignore_template"
    ),
    "flags": (
        "private fork archived disabled auto_init has_issues has_wiki has_pages has_projects has_downloads"
        " allow_merge_commit allow_rebase_merge allow_squash_merge"
    ),
    "times": f"{_CREATED_UPDATED} pushed_at",
    "links": (
        "html clone git mirror ssh svn archive assignees blobs branches collaborators comments"
        " commits compare contents contributors deployments downloads events forks git_commits"
        " git_refs git_tags hooks issue_comment issue_events issues keys labels languages merges"
        " milestones notifications pulls releases stargazers statuses subscribers subscription tags"
        " trees teams"
    ),
}
REPOSITORY = build_struct(
    **_REPOSITORY_SCALARS,
    owner=USER,
    organization=ORGANIZATION,
    parent=REPOSITORY_LINK,
    source=REPOSITORY_LINK,
    topics=STRING_ARRAY,
    permissions=PERMISSIONS,
    license=build_struct(texts="key name spdx_id", links="html"),
    code_of_conduct=build_struct(texts="key name url"),
)
# In push payloads, the repository's organization is a name string rather than a struct.
PUSHED_REPOSITORY = build_struct(
    **_REPOSITORY_SCALARS, owner=USER, organization=StringType(), topics=STRING_ARRAY
)

TEAM = build_struct(
    integers="id members_count repos_count",
    texts="name slug description permission privacy ldap_dn",
    links="members repositories",
    organization=ORGANIZATION,
    parent=build_struct(integers="id", texts="name slug"),
)
INVITATION = build_struct(
    integers="id team_count",
    texts="login email role",
    times="created_at",
    links="invitation_team",
    inviter=USER,
)
MEMBERSHIP = build_struct(
    texts="state role", links="organization", organization=ORGANIZATION, user=USER
)
INSTALLATION = build_struct(
    integers="id app_id target_id",
    texts="target_type repository_selection single_file_name",
    times=_CREATED_UPDATED,
    links="access_tokens repositories html",
    account=USER,
    events=STRING_ARRAY,
    permissions=MapType(StringType(), StringType()),
)
HOOK = build_struct(
    integers="id",
    flags="active",
    times=_CREATED_UPDATED,
    links="",
    events=STRING_ARRAY,
    config=MapType(StringType(), StringType()),
)
DEPLOY_KEY = build_struct(integers="id", texts="title key", flags="read_only", links="")
MARKETPLACE_PURCHASE = build_struct(
    integers="unit_count",
    texts="billing_cycle",
    flags="on_free_trial",
    times="next_billing_date free_trial_ends_on",
    account=build_struct(
        integers="id", texts="login type email organization_billing_email", links=""
    ),
    plan=build_struct(
        integers="id monthly_price_in_cents yearly_price_in_cents",
        texts="name description state price_model unit_name",
        flags="has_free_trial",
        links="accounts",
        bullets=STRING_ARRAY,
    ),
)

_COMMIT_AUTHOR = build_struct(texts="name email username", times="date")
_COMMIT_LINK = build_struct(texts="sha", links="html")
_COMMIT = build_struct(
    integers="comment_count",
    texts="sha message",
    links="html",
    author=_COMMIT_AUTHOR,
    committer=_COMMIT_AUTHOR,
    tree=_COMMIT_LINK,
    parents=ArrayType(_COMMIT_LINK),
    verification=build_struct(texts="reason signature payload", flags="verified"),
)
REPOSITORY_COMMIT = build_struct(
    texts="sha",
    links="html comments",
    commit=_COMMIT,
    author=USER,
    committer=USER,
    parents=ArrayType(_COMMIT_LINK),
    stats=build_struct(integers="additions deletions total"),
    files=ArrayType(
        build_struct(
            integers="additions deletions changes",
            texts="sha filename previous_filename status patch",
            links="blob raw contents",
        )
    ),
)
PUSHED_COMMIT = build_struct(
    texts="sha id tree_id message url",
    flags="distinct",
    times="timestamp",
    author=_COMMIT_AUTHOR,
    committer=_COMMIT_AUTHOR,
    added=STRING_ARRAY,
    removed=STRING_ARRAY,
    modified=STRING_ARRAY,
)
BRANCH = build_struct(texts="name", flags="protected", commit=_COMMIT_LINK)

LABEL = build_struct(
    integers="id", texts="name color description", flags="default", links=""
)
MILESTONE = build_struct(
    integers="id number open_issues closed_issues",
    texts="state title description",
    times=f"{_CREATED_UPDATED} closed_at due_on",
    links="html labels",
    creator=USER,
)
_REACTIONS = build_struct(
    integers="total_count +1 -1 laugh confused heart hooray", texts="url"
)
_TRIAGE_FIELDS = {
    "user": USER,
    "assignee": USER,
    "assignees": ArrayType(USER),
    "labels": ArrayType(LABEL),
    "milestone": MILESTONE,
}
ISSUE = build_struct(
    integers="id number comments",
    texts="state title body active_lock_reason",
    flags="locked",
    times=f"{_CREATED_UPDATED} closed_at",
    links="html comments events labels repository",
    **_TRIAGE_FIELDS,
    closed_by=USER,
    reactions=_REACTIONS,
    repository=REPOSITORY,
    pull_request=build_struct(texts="url html_url diff_url patch_url"),
)
_PULL_BRANCH = build_struct(texts="label ref sha", repo=REPOSITORY, user=USER)
PULL_REQUEST = build_struct(
    integers="id number comments review_comments commits additions deletions changed_files",
    texts="state title body author_association mergeable_state merge_commit_sha active_lock_reason",
    flags="draft merged mergeable maintainer_can_modify",
    times=f"{_CREATED_UPDATED} closed_at merged_at",
    links="html issue statuses diff patch commits comments review_comments review_comment",
    **_TRIAGE_FIELDS,
    merged_by=USER,
    requested_reviewers=ArrayType(USER),
    requested_teams=ArrayType(TEAM),
    head=_PULL_BRANCH,
    base=_PULL_BRANCH,
)
REVIEW = build_struct(
    integers="id",
    texts="state body commit_id",
    times="submitted_at",
    links="html pull_request",
    user=USER,
)

_COMMENT_FIELDS = {"times": _CREATED_UPDATED, "user": USER, "reactions": _REACTIONS}
ISSUE_COMMENT = build_struct(
    integers="id",
    texts="body author_association",
    links="html issue",
    **_COMMENT_FIELDS,
)
COMMIT_COMMENT = build_struct(
    integers="id position",
    texts="body commit_id path",
    links="html",
    **_COMMENT_FIELDS,
)
REVIEW_COMMENT = build_struct(
    integers="id in_reply_to_id pull_request_review_id position original_position",
    texts="body author_association commit_id original_commit_id path diff_hunk",
    links="html pull_request",
    **_COMMENT_FIELDS,
)

_RELEASE_ASSET = build_struct(
    integers="id size download_count",
    texts="name label state content_type",
    times=_CREATED_UPDATED,
    links="browser_download",
    uploader=USER,
)
RELEASE = build_struct(
    integers="id",
    texts="name tag_name target_commitish body",
    flags="draft prerelease",
    times="created_at published_at",
    links="html assets upload zipball tarball",
    author=USER,
    assets=ArrayType(_RELEASE_ASSET),
)

_APP = build_struct(
    integers="id",
    texts="name description",
    times=_CREATED_UPDATED,
    links="external html",
    owner=USER,
)
_BRANCH_LINK = build_struct(texts="ref sha", repo=REPOSITORY_LINK)
_PULL_LINKS = ArrayType(
    build_struct(integers="id number", head=_BRANCH_LINK, base=_BRANCH_LINK)
)
CHECK_SUITE = build_struct(
    integers="id",
    texts="status conclusion head_branch head_sha before after",
    links="",
    app=_APP,
    head_commit=_COMMIT,
    repository=REPOSITORY,
    pull_requests=_PULL_LINKS,
)
CHECK_RUN = build_struct(
    integers="id",
    texts="name status conclusion head_sha external_id",
    times="started_at completed_at",
    links="html details",
    app=_APP,
    check_suite=CHECK_SUITE,
    pull_requests=_PULL_LINKS,
    output=build_struct(
        integers="annotations_count",
        texts="title summary text annotations_url",
        annotations=ArrayType(
            build_struct(
                integers="start_line end_line",
                texts="path annotation_level title message raw_details",
            )
        ),
        images=ArrayType(build_struct(texts="alt caption image_url")),
    ),
)
DEPLOYMENT = build_struct(
    integers="id",
    texts="sha ref task environment description payload",
    times=_CREATED_UPDATED,
    links="statuses repository",
    creator=USER,
)
DEPLOYMENT_STATUS = build_struct(
    integers="id",
    texts="state description target_url",
    times=_CREATED_UPDATED,
    links="deployment repository",
    creator=USER,
)
PAGE_BUILD = build_struct(
    integers="duration",
    texts="status commit",
    times=_CREATED_UPDATED,
    links="",
    pusher=USER,
    error=build_struct(texts="message"),
)
WIKI_PAGE = build_struct(texts="page_name title summary action sha html_url")
VULNERABILITY_ALERT = build_struct(
    integers="id",
    texts="affected_package_name affected_range fixed_in external_identifier external_reference dismiss_reason",
    times="dismissed_at",
    dismisser=USER,
)

PROJECT = build_struct(
    integers="id number",
    texts="name body state",
    times=_CREATED_UPDATED,
    links="html columns owner",
    creator=USER,
)
PROJECT_COLUMN = build_struct(
    integers="id", texts="name", times=_CREATED_UPDATED, links="project cards"
)
PROJECT_CARD = build_struct(
    integers="id project_id column_id",
    texts="note column_name previous_column_name",
    flags="archived",
    times=_CREATED_UPDATED,
    links="column content project",
    creator=USER,
)
