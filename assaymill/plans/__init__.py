"""Jobs that read and write datasets, and their orchestration into a release run."""
