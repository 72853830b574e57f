"""Reports on how a rule set behaves on a source, used for tuning rules."""
