"""Generic, skew-resistant DataFrame operators with no loyalty-specific logic."""
