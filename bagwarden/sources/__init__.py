"""Readers and writers: input tables, stored tables, manifest files, folder trees and exports."""
