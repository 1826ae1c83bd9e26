"""Sources and sinks: capture files, stored tables, libsvm points, text reports."""
