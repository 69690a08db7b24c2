"""The page classifier: feature engineering, decision trees and hyperparameter tuning."""
