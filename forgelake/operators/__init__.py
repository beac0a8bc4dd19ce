"""DataFrame operators over events, commits, webhooks, statistics, traffic and graphs."""
