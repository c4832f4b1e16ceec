"""JSON exports of the event collection and its dumps."""
