"""``spark-submit`` entry point of the co-purchase text job (see basketflow.plans.textjob)."""

from basketflow.plans.textjob import main

if __name__ == "__main__":
    main()
