"""Jobs that write files or update stored state. Each runs eagerly and is safe to rerun."""
