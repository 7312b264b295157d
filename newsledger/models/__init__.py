"""Models for prioritizing feature searches and selecting news for alerts."""
