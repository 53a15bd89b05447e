from halfstar.cli import main
from halfstar.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
