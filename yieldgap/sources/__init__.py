"""Sources and sinks: inbox directories, workbooks, manifests, datasets and the versioned store."""
