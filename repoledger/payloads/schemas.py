"""Payload schemas for all known event types."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructType

from repoledger.payloads import entities
from repoledger.payloads.entities import build_changes_struct, build_struct
from repoledger.payloads.event_types import APP_AUTHORIZATION_TYPE

# Event context and sender fields that can appear in any payload.
_COMMON_FIELDS = {
    "repository": entities.REPOSITORY,
    "organization": entities.ORGANIZATION,
    "sender": entities.USER,
    "installation": entities.INSTALLATION,
}
_TITLE_BODY_CHANGES = build_changes_struct("title", "body")
_REPOSITORIES = ArrayType(entities.REPOSITORY)


def _build_payload_schema(**fields: str | DataType) -> StructType:
    return build_struct(
        **fields,
        **{
            name: entity
            for name, entity in _COMMON_FIELDS.items()
            if name not in fields
        },
    )


PAYLOAD_SCHEMAS: dict[str, StructType] = {
    "CheckRunEvent": _build_payload_schema(
        texts="action",
        check_run=entities.CHECK_RUN,
        requested_action=build_struct(texts="identifier"),
    ),
    "CheckSuiteEvent": _build_payload_schema(
        texts="action", check_suite=entities.CHECK_SUITE
    ),
    "CommitCommentEvent": _build_payload_schema(
        texts="action", comment=entities.COMMIT_COMMENT
    ),
    "CreateEvent": _build_payload_schema(
        texts="ref ref_type master_branch description pusher_type"
    ),
    "DeleteEvent": _build_payload_schema(texts="ref ref_type pusher_type"),
    "DeployKeyEvent": _build_payload_schema(texts="action", key=entities.DEPLOY_KEY),
    "DeploymentEvent": _build_payload_schema(deployment=entities.DEPLOYMENT),
    "DeploymentStatusEvent": _build_payload_schema(
        deployment=entities.DEPLOYMENT, deployment_status=entities.DEPLOYMENT_STATUS
    ),
    "ForkEvent": _build_payload_schema(forkee=entities.REPOSITORY),
    APP_AUTHORIZATION_TYPE: _build_payload_schema(texts="action"),
    "GollumEvent": _build_payload_schema(pages=ArrayType(entities.WIKI_PAGE)),
    "InstallationEvent": _build_payload_schema(
        texts="action", repositories=_REPOSITORIES
    ),
    "InstallationRepositoriesEvent": _build_payload_schema(
        texts="action repository_selection",
        repositories_added=_REPOSITORIES,
        repositories_removed=_REPOSITORIES,
    ),
    "IssueCommentEvent": _build_payload_schema(
        texts="action",
        issue=entities.ISSUE,
        comment=entities.ISSUE_COMMENT,
        changes=_TITLE_BODY_CHANGES,
    ),
    "IssuesEvent": _build_payload_schema(
        texts="action",
        issue=entities.ISSUE,
        assignee=entities.USER,
        label=entities.LABEL,
        changes=_TITLE_BODY_CHANGES,
    ),
    "LabelEvent": _build_payload_schema(
        texts="action", label=entities.LABEL, changes=_TITLE_BODY_CHANGES
    ),
    "MarketplacePurchaseEvent": _build_payload_schema(
        texts="action",
        times="effective_date",
        marketplace_purchase=entities.MARKETPLACE_PURCHASE,
        previous_marketplace_purchase=entities.MARKETPLACE_PURCHASE,
    ),
    "MemberEvent": _build_payload_schema(texts="action", member=entities.USER),
    "MembershipEvent": _build_payload_schema(
        texts="action scope", member=entities.USER, team=entities.TEAM
    ),
    "MetaEvent": _build_payload_schema(
        integers="hook_id", texts="action", hook=entities.HOOK
    ),
    "MilestoneEvent": _build_payload_schema(
        texts="action", milestone=entities.MILESTONE, changes=_TITLE_BODY_CHANGES
    ),
    "OrganizationEvent": _build_payload_schema(
        texts="action", invitation=entities.INVITATION, membership=entities.MEMBERSHIP
    ),
    "OrgBlockEvent": _build_payload_schema(texts="action", blocked_user=entities.USER),
    "PageBuildEvent": _build_payload_schema(integers="id", build=entities.PAGE_BUILD),
    "PingEvent": _build_payload_schema(
        integers="hook_id", texts="zen", hook=entities.HOOK
    ),
    "ProjectEvent": _build_payload_schema(
        texts="action",
        project=entities.PROJECT,
        changes=build_changes_struct("name", "body"),
    ),
    "ProjectCardEvent": _build_payload_schema(
        integers="after_id",
        texts="action",
        project_card=entities.PROJECT_CARD,
        changes=build_changes_struct("note"),
    ),
    "ProjectColumnEvent": _build_payload_schema(
        integers="after_id",
        texts="action",
        project_column=entities.PROJECT_COLUMN,
        changes=build_changes_struct("name"),
    ),
    "PublicEvent": _build_payload_schema(),
    "PullRequestEvent": _build_payload_schema(
        integers="number",
        texts="action",
        pull_request=entities.PULL_REQUEST,
        assignee=entities.USER,
        requested_reviewer=entities.USER,
        label=entities.LABEL,
        changes=_TITLE_BODY_CHANGES,
    ),
    "PullRequestReviewEvent": _build_payload_schema(
        texts="action", review=entities.REVIEW, pull_request=entities.PULL_REQUEST
    ),
    "PullRequestReviewCommentEvent": _build_payload_schema(
        texts="action",
        comment=entities.REVIEW_COMMENT,
        pull_request=entities.PULL_REQUEST,
        changes=_TITLE_BODY_CHANGES,
    ),
    "PushEvent": _build_payload_schema(
        integers="push_id size distinct_size",
        texts="ref base_ref head before after compare",
        flags="created deleted forced",
        commits=ArrayType(entities.PUSHED_COMMIT),
        head_commit=entities.PUSHED_COMMIT,
        pusher=entities.USER,
        repository=entities.PUSHED_REPOSITORY,
    ),
    "ReleaseEvent": _build_payload_schema(texts="action", release=entities.RELEASE),
    "RepositoryEvent": _build_payload_schema(texts="action"),
    "RepositoryVulnerabilityAlertEvent": _build_payload_schema(
        texts="action", alert=entities.VULNERABILITY_ALERT
    ),
    "StarEvent": _build_payload_schema(texts="action", times="starred_at"),
    "StatusEvent": _build_payload_schema(
        integers="id",
        texts="sha name context state description target_url",
        times="created_at updated_at",
        commit=entities.REPOSITORY_COMMIT,
        branches=ArrayType(entities.BRANCH),
    ),
    "TeamEvent": _build_payload_schema(
        texts="action",
        team=entities.TEAM,
        changes=build_changes_struct(
            "name",
            "description",
            "privacy",
            repository=build_struct(
                permissions=build_struct(**{"from": entities.PERMISSIONS})
            ),
        ),
    ),
    "TeamAddEvent": _build_payload_schema(team=entities.TEAM),
    "WatchEvent": _build_payload_schema(texts="action"),
}
