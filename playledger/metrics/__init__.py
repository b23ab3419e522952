"""Named metrics over the session and transaction facts."""
