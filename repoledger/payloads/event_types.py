"""Known event types and the mapping from webhook event names to event types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known values of the webhook event header.
WEBHOOK_NAMES = tuple("""
    check_run check_suite commit_comment create delete deploy_key deployment deployment_status fork
    gollum installation installation_repositories issue_comment issues label marketplace_purchase
    member membership meta milestone organization org_block page_build ping project project_card
    project_column public pull_request pull_request_review pull_request_review_comment push release
    repository repository_vulnerability_alert star status team team_add watch
    """.split())

# The only known event type without a webhook name.
APP_AUTHORIZATION_TYPE = "GitHubAppAuthorizationEvent"

EVENT_TYPE_BY_WEBHOOK = {
    name: name.title().replace("_", "") + "Event" for name in WEBHOOK_NAMES
}
KNOWN_TYPES = (*EVENT_TYPE_BY_WEBHOOK.values(), APP_AUTHORIZATION_TYPE)


def webhook_to_event_type(event_name: Column | str) -> Column:
    """Map a webhook event name to its event type, e.g. ``team_add`` to ``TeamAddEvent``."""
    map_entries_sql = ", ".join(
        f"'{name}', '{event_type}'"
        for name, event_type in EVENT_TYPE_BY_WEBHOOK.items()
    )
    return F.try_element_at(F.expr(f"map({map_entries_sql})"), event_name)
