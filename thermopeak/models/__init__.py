"""Statistical and machine learning models of each publisher's temperature."""
