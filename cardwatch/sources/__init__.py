"""Sources and sinks: tables, message topics, and the document and relational stores."""
