"""Table operators the reports are built from: ranking, numbering, geocoding, nearest sites."""
