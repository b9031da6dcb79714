"""DataFrame-to-DataFrame operators of the intrusion-detection lake."""
