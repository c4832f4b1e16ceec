"""Jobs that publish stored events to the topic."""
