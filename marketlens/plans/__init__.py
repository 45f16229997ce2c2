"""Jobs that chain operators into pipelines and manage their input and output folders."""
