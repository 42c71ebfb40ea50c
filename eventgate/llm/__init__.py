"""Jobs that prepare a text corpus for language-model training: one module per job, each usable alone."""
