"""Click models: logistic regression, classification trees and random forests."""
